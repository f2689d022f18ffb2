-- uses: export_records, participant_tokens
WITH fields AS (
    SELECT
        token, measure, record -> field AS field_value,
        TRY_CAST(record ->> 'startTimeInSeconds' AS BIGINT) AS start,
        if((record ->> 'calendarDate') ~ '^\d{4}-\d\d-\d\d$',
            TRY_CAST(record ->> 'calendarDate' AS DATE), NULL) AS calendar_date
    FROM export_records
    JOIN (VALUES
        ('heart_rate', 'dailies', 'timeOffsetHeartRateSamples'),
        ('stress', 'stress', 'stressByOffset'),
        ('oxygen', 'pulseox', 'oxygenByOffset'),
        ('breaths', 'respiration', 'breathsByOffset'),
        ('steps', 'dailies', 'steps'),
        ('weight', 'bodycomposition', 'weightGrams'),
        ('sleep', 'sleep', 'stages')
    ) m (measure, export_type, field) ON contains(lower(file_path), export_type)
    WHERE NOT regexp_matches(file_path, 'processed|extra_export')
        AND (export_type <> 'dailies' OR decision = 'selected')
        AND json_type(record, 'startTimeInSeconds') LIKE '%BIGINT'
), readings AS (
    SELECT
        token, measure, start + CAST(entry.key AS BIGINT) AS instant,
        CAST(timezone('Europe/Amsterdam', to_timestamp(instant)) AS DATE) AS date,
        TRY_CAST(entry.value AS BIGINT) AS reading
    FROM (
        FROM fields
        WHERE measure IN ('heart_rate', 'stress', 'oxygen', 'breaths')
            AND regexp_full_match(field_value, '\{("-?\d{1,9}":(-?\d{1,9}|null),?)*\}')
    ), json_each(field_value) entry
    UNION ALL
    SELECT
        token, measure, start,
        coalesce(calendar_date, CAST(timezone('Europe/Amsterdam', to_timestamp(start)) AS DATE)),
        CAST(list_sum([
            CAST(number AS BIGINT)
            FOR number IN if(measure = 'sleep', field_value -> '$[*].seconds', [field_value])
            IF json_type(number) LIKE '%BIGINT']) AS BIGINT)
    FROM fields
    WHERE measure IN ('steps', 'weight', 'sleep')
)
SELECT
    participant_id, token, measure, date, count(*) AS readings,
    min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM (SELECT token, measure, date, instant, max(reading) AS reading FROM readings GROUP BY ALL)
JOIN participant_tokens USING (token)
WHERE reading IS NOT NULL
GROUP BY ALL
