-- uses: daily_records
WITH entries AS (
    SELECT token, start_epoch, unnest(regexp_extract_all(samples, '"(-?\d+)":-?\d', 1)) AS seconds
    FROM daily_records
    WHERE token IS NOT NULL AND start_epoch IS NOT NULL
        AND regexp_full_match(samples, '\{("-?\d{1,9}":(-?\d{1,9}|null),?)*\}')
)
SELECT DISTINCT
    token, start_epoch + CAST(seconds AS BIGINT) AS sample_epoch,
    timezone('Europe/Amsterdam', to_timestamp(sample_epoch)) AS local_time
FROM entries
