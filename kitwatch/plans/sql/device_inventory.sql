-- uses: listed_paths
SELECT file_path, family, imei, file_date, min(stored_at) AS first_stored_at
FROM listed_paths
WHERE family IS NOT NULL AND imei IS NOT NULL
GROUP BY ALL
