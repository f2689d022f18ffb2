-- uses: listed_paths
WITH judged AS (
    SELECT *, CAST(stored_at AS DATE) - file_date BETWEEN 0 AND 3 AS timely
    FROM listed_paths
    WHERE family IS NOT NULL AND imei IS NOT NULL AND file_date IS NOT NULL
)
SELECT
    family, imei, file_date, count(DISTINCT file_path) FILTER (timely) AS files,
    count(*) FILTER (NOT timely) AS rows_set_aside
FROM judged
GROUP BY ALL
