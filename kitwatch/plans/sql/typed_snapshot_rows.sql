WITH cleaned AS (
    SELECT
        snapshot_path,
        nullif(nullif(nullif(COLUMNS(* EXCLUDE (snapshot_path)), ''), 'nan'), 'None') AS "raw_\0"
    FROM snapshot_rows
)
SELECT
    snapshot_path,
    raw_token AS token,
    if(raw_calendar_date ~ '^\d{4}-\d\d-\d\d$' AND raw_calendar_date >= '0001',
        TRY_CAST(raw_calendar_date AS DATE), NULL) AS calendar_date,
    if(raw_start_epoch ~ '^\d{1,10}(\.0)?$', TRY_CAST(raw_start_epoch AS BIGINT), NULL)
        AS start_epoch,
    if(raw_steps ~ '^\d{1,10}(\.0)?$', TRY_CAST(raw_steps AS BIGINT), NULL) AS steps,
    raw_samples AS samples,
    CASE WHEN raw_samples IS NULL THEN 'missing'
         WHEN raw_samples ~ '^\s*\{\s*\}\s*$' THEN 'empty'
         WHEN raw_samples ~ replace('^\s*\{ENTRY(,ENTRY)*\}\s*$', 'ENTRY',
             '\s*(''-?\d{1,9}''|"-?\d{1,9}")\s*:\s*(-?\d{1,9}|None|null)\s*') THEN 'ok'
         ELSE 'bad' END AS map_status,
    CAST(if(map_status = 'ok', len(regexp_extract_all(raw_samples, ':\s*-?\d')), 0) AS INTEGER)
        AS readings,
    raw_file_name AS file_name,
    if(raw_file_date ~ '^\d{4}-\d\d-\d\d$' AND raw_file_date >= '0001',
        TRY_CAST(raw_file_date AS DATE), NULL) AS file_date
FROM cleaned
