-- uses: export_records
SELECT export_type, file_name, file_date, any_value(record) AS record, min(stored_at) AS stored_at
FROM export_records
JOIN (SELECT file_path, stored_at FROM export_files) USING (file_path)
JOIN unnest([
    'dailies', 'daily', 'stress', 'pulseox', 'sleep', 'usermetric', 'epoch', 'bodycomposition',
    'respiration'
]) t (export_type) ON contains(lower(file_path), export_type)
WHERE NOT regexp_matches(file_path, 'processed|extra_export') AND file_date >= DATE '2025-03-25'
GROUP BY export_type, file_name, file_date, content
