-- uses: loan_day_status
WITH days AS (
    SELECT
        *,
        count(*) FILTER (status = 'present') OVER (loan ORDER BY date) AS present_before,
        count(*) FILTER (status = 'present') OVER loan AS present_in_all
    FROM loan_day_status
    WINDOW loan AS (PARTITION BY batch_name, participant_id, sensor_type, imei)
)
SELECT
    batch_name, participant_id, sensor_type, imei,
    min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
    CASE WHEN present_in_all = 0 THEN 'whole'
         WHEN present_before = 0 THEN 'leading'
         WHEN present_before = present_in_all THEN 'trailing'
         ELSE 'inner' END AS kind
FROM days
WHERE status = 'missing'
GROUP BY batch_name, participant_id, sensor_type, imei, present_before, present_in_all
