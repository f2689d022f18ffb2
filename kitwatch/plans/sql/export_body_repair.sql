-- uses: readable_exports
SELECT
    file_path, coalesce(status, 'rejected') AS status, coalesce(len(records), 0) AS record_count
FROM export_files
LEFT JOIN readable_exports USING (file_path)
