-- uses: newest_entries
WITH readings AS (
    FROM newest_entries WHERE reading IS NOT NULL
), contents AS (
    SELECT
        s.token, s.calendar_date, count(DISTINCT sample_epoch) AS size,
        list_sort(list(DISTINCT [sample_epoch, reading])) AS content
    FROM newest_summaries s
    LEFT JOIN readings USING (summary)
    WHERE map_status IN ('ok', 'empty')
        AND s.token IS NOT NULL AND s.calendar_date IS NOT NULL AND start_epoch IS NOT NULL
    GROUP BY summary, s.token, s.calendar_date
), unions AS (
    SELECT
        token, calendar_date, count(DISTINCT sample_epoch) AS all_instants,
        count(DISTINCT (sample_epoch, reading)) AS all_pairs
    FROM readings
    GROUP BY ALL
)
SELECT
    token, calendar_date, count(*) AS copies, count(DISTINCT content) AS versions,
    coalesce(all_instants, 0) AS instants, max(size) AS fullest,
    CASE WHEN versions = 1 THEN 'identical'
         WHEN all_pairs > all_instants THEN 'conflicting'
         WHEN fullest = all_instants THEN 'contained'
         ELSE 'scattered' END AS kind
FROM contents
LEFT JOIN unions USING (token, calendar_date)
GROUP BY token, calendar_date, all_instants, all_pairs
HAVING copies > 1
