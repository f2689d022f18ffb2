-- uses: field_kinds
SELECT * EXCLUDE (read_from) FROM field_kinds WHERE read_from = 'csv' AND export_type = 'dailies'
