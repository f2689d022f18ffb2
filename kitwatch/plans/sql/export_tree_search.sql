-- uses: unpacked_exports, export_file_selection
SELECT search, file_path, file_name, file_date, size_bytes
FROM unpacked_exports
JOIN export_file_selection USING (file_path)
JOIN (VALUES ('all', '%'), ('daily_names', 'daily%'), ('measurement_week', '%.json'))
    s (search, pattern) ON file_name LIKE pattern
WHERE search <> 'measurement_week' OR file_date BETWEEN DATE '2026-01-22' AND DATE '2026-01-28'
