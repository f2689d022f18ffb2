-- uses: export_records
SELECT DISTINCT ON (export_type, file_name, file_date, content)
    export_type, file_name, file_date, token,
    CAST(len(json_keys(record)) AS INTEGER) AS field_count, content AS record
FROM export_records
JOIN unnest([
    'daily', 'stress', 'pulseox', 'sleep', 'usermetric', 'epoch', 'bodycomposition', 'respiration'
]) t (export_type) ON contains(lower(file_path), export_type)
WHERE NOT contains(file_path, 'processed') AND NOT contains(file_path, 'extra_export')
