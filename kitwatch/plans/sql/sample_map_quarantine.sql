-- uses: newest_summaries
SELECT
    token, calendar_date, file_name,
    CASE WHEN map_status = 'bad' THEN 'bad_map'
         WHEN start_epoch IS NULL THEN 'no_start'
         ELSE 'no_token' END AS reason,
    samples
FROM newest_summaries
WHERE map_status = 'bad' OR (map_status = 'ok' AND (start_epoch IS NULL OR token IS NULL))
