-- uses: selected_daily_records, unpacked_exports
SELECT DISTINCT ON (file_name, file_date, content) * EXCLUDE (file_path, content, samples)
FROM selected_daily_records
WHERE file_path IN (SELECT file_path FROM unpacked_exports)
