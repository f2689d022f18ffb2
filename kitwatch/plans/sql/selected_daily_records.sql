-- uses: export_records
SELECT
    file_path, content, token,
    if((record ->> 'calendarDate') ~ '^\d{4}-\d\d-\d\d$' AND (record ->> 'calendarDate') >= '0001',
        TRY_CAST(record ->> 'calendarDate' AS DATE), NULL) AS calendar_date,
    if(json_type(record, 'startTimeInSeconds') LIKE '%BIGINT',
        TRY_CAST(record ->> 'startTimeInSeconds' AS BIGINT), NULL) AS start_epoch,
    if(json_type(record, 'steps') LIKE '%BIGINT',
        TRY_CAST(record ->> 'steps' AS BIGINT), NULL) AS steps,
    record -> 'timeOffsetHeartRateSamples' AS samples,
    if(json_type(samples) = 'OBJECT',
        CAST(len(json_keys(samples)) AS INTEGER), NULL) AS sample_entries,
    file_name, file_date
FROM export_records
WHERE decision = 'selected'
