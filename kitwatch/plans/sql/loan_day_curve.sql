-- uses: loan_day_status
WITH days AS (
    SELECT
        *,
        bool_or(status = 'present') OVER (loan ORDER BY date) AS has_started,
        bool_or(status = 'present') OVER (loan ORDER BY date DESC) AS goes_on
    FROM loan_day_status
    WINDOW loan AS (PARTITION BY batch_name, participant_id, sensor_type, imei)
)
SELECT
    sensor_type, day_number, count(*) AS loans,
    count(*) FILTER (status = 'present') AS present,
    count(*) FILTER (NOT has_started) AS not_started,
    count(*) FILTER (has_started AND NOT goes_on) AS stopped,
    loans - present - not_started - stopped AS paused,
    present / loans AS present_share
FROM days
GROUP BY sensor_type, day_number
