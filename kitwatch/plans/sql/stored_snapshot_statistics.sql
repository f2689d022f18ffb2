-- uses: published_records, participant_tokens
WITH cells AS (
    SELECT
        record ->> 'userAccessToken' AS token, record ->> 'calendarDate' AS day,
        record ->> 'startTimeInSeconds' AS start, record ->> 'timeOffsetHeartRateSamples' AS samples
    FROM published_records
    WHERE export_type = 'dailies' AND stored_at < TIMESTAMP '2026-01-30 07:00:00'
), summaries AS (
    SELECT
        token, samples,
        if(day ~ '^\d{4}-\d\d-\d\d$' AND day >= '0001', TRY_CAST(day AS DATE), NULL) AS date,
        if(start ~ '^\d{1,10}(\.0)?$', TRY_CAST(start AS BIGINT), NULL) AS start_epoch
    FROM cells
    WHERE token NOT IN ('', 'nan', 'None')
), entries AS (
    SELECT token, start_epoch, unnest(string_split(samples, ',')) AS entry
    FROM summaries
    WHERE start_epoch IS NOT NULL AND samples ~ replace('^\s*\{ENTRY(,ENTRY)*\}\s*$', 'ENTRY',
        '\s*(''-?\d{1,9}''|"-?\d{1,9}")\s*:\s*(-?\d{1,9}|None|null)\s*')
), instants AS (
    SELECT DISTINCT
        token, start_epoch + CAST(regexp_extract(entry, '-?\d+') AS BIGINT) AS instant,
        timezone('Europe/Amsterdam', to_timestamp(instant)) AS local_time
    FROM entries
    WHERE regexp_matches(entry, ':\s*-?\d')
), hours AS (
    SELECT
        token, 24 * count(DISTINCT CAST(local_time AS DATE)) AS hour_rows,
        count(DISTINCT date_trunc('hour', local_time)) AS sampled_hours, count(*) AS measurements
    FROM instants
    GROUP BY token
), overview AS (
    SELECT
        participant_id, token, count(DISTINCT date) AS days_reported,
        min(min(date)) OVER (PARTITION BY participant_id) AS min_date,
        max(max(date)) OVER (PARTITION BY participant_id) AS max_date
    FROM participant_tokens
    LEFT JOIN summaries USING (token)
    GROUP BY participant_id, token
)
SELECT
    overview.*, coalesce(hour_rows, 0) AS hour_rows, coalesce(sampled_hours, 0) AS sampled_hours,
    coalesce(measurements, 0) AS measurements
FROM overview
LEFT JOIN hours USING (token)
