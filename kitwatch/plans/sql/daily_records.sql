-- uses: selected_daily_records
SELECT DISTINCT ON (file_name, file_date, content) * EXCLUDE (file_path, content)
FROM selected_daily_records
