-- uses: newest_summaries
WITH entries AS (
    SELECT summary, token, calendar_date, start_epoch, unnest(string_split(samples, ',')) AS entry
    FROM newest_summaries
    WHERE map_status = 'ok' AND token IS NOT NULL AND start_epoch IS NOT NULL
)
SELECT
    summary, token, calendar_date,
    start_epoch + CAST(regexp_extract(entry, '-?\d+') AS BIGINT) AS sample_epoch,
    timezone('Europe/Amsterdam', to_timestamp(sample_epoch)) AS local_time,
    TRY_CAST(regexp_extract(entry, ':\s*(-?\d+)', 1) AS INTEGER) AS reading
FROM entries
