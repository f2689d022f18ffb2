-- uses: loan_day_status, wearable_day_status
SELECT
    CASE WHEN grouping(batch_name) = 0 AND grouping(sensor_type) = 0 THEN 'batch_type'
         WHEN grouping(batch_name) = 0 THEN 'batch'
         WHEN grouping(sensor_type) = 0 THEN 'type'
         ELSE 'all' END AS level,
    batch_name, sensor_type, count(DISTINCT participant_id) AS participants,
    count(*) AS expected_days, count(*) FILTER (status = 'present') AS present_days,
    present_days / expected_days AS completeness
FROM (
    SELECT batch_name, participant_id, sensor_type, status FROM loan_day_status
    UNION ALL
    SELECT batch_name, participant_id, 'garmin', status FROM wearable_day_status WHERE in_loan
)
GROUP BY CUBE (batch_name, sensor_type)
HAVING count(*) > 0
