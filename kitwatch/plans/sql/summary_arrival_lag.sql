-- uses: export_records
WITH versions AS (
    SELECT
        token, record ->> 'calendarDate' AS written,
        if(written ~ '^\d{4}-\d\d-\d\d$' AND written >= '0001', TRY_CAST(written AS DATE), NULL)
            AS day,
        CAST(CAST(stored_at AS DATE) - day AS INTEGER) AS days_after,
        coalesce(len(json_keys(record, 'timeOffsetHeartRateSamples')), 0) AS entries
    FROM export_records
    JOIN export_files USING (file_path)
    WHERE decision = 'selected'
), days AS (
    SELECT
        CAST(date_trunc('month', day) AS DATE) AS month, min(days_after) AS first_lag,
        first(days_after ORDER BY entries DESC, days_after) AS fullest_lag
    FROM versions
    WHERE token IS NOT NULL AND day IS NOT NULL
    GROUP BY token, day
)
SELECT
    month, days_after,
    count(*) FILTER (first_lag = days_after) AS first_came,
    count(*) FILTER (fullest_lag = days_after) AS completed,
    count(*) FILTER (first_lag <= days_after) / count(*) AS share_come,
    count(*) FILTER (fullest_lag <= days_after) / count(*) AS share_complete
FROM (SELECT DISTINCT month, unnest([first_lag, fullest_lag]) AS days_after FROM days)
JOIN days USING (month)
GROUP BY month, days_after
