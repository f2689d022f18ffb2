-- uses: listed_paths
WITH arrived AS (
    SELECT *, CAST(min(stored_at) OVER (PARTITION BY file_path) AS DATE) AS arrival_date
    FROM listed_paths
)
SELECT
    arrival_date,
    CASE WHEN family IS NULL THEN 'other_root'
         WHEN imei IS NULL THEN 'no_imei'
         WHEN file_date IS NULL THEN 'undated'
         WHEN file_date > arrival_date THEN 'future_date'
         ELSE 'usable' END AS outcome,
    count(DISTINCT file_path) AS paths, count(*) AS listing_rows, min(file_path) AS example_path
FROM arrived
GROUP BY ALL
