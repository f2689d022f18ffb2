-- uses: typed_snapshot_rows, latest_snapshot
WITH ranked AS (
    SELECT
        min(snapshot_path) AS snapshot_path, row_number() OVER (ORDER BY snapshot_date DESC) AS age
    FROM latest_snapshot
    WHERE snapshot_date IS NOT NULL AND string_split(snapshot_path, '/')[-1] LIKE 'dailies%'
    GROUP BY snapshot_date
), days AS (
    SELECT age, token, calendar_date, max(readings) AS readings
    FROM typed_snapshot_rows
    JOIN ranked USING (snapshot_path)
    WHERE token IS NOT NULL AND calendar_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    token, calendar_date,
    CASE WHEN o.readings IS NULL THEN 'added'
         WHEN n.readings IS NULL THEN 'removed'
         WHEN n.readings > o.readings THEN 'grown'
         ELSE 'shrunk' END AS change,
    o.readings AS old_readings, n.readings AS new_readings
FROM (FROM days WHERE age = 2) o
FULL JOIN (FROM days WHERE age = 1) n USING (token, calendar_date)
WHERE o.readings IS DISTINCT FROM n.readings
