-- uses: device_assignments, return_times
SELECT
    batch_name, participant_id, sensor_type, imei, family, sent_at,
    coalesce(returned, TIMESTAMP '2026-01-30 07:00:00') AS loan_end,
    returned IS NULL AS is_open
FROM device_assignments
LEFT JOIN return_times USING (returned_at)
QUALIFY row_number() OVER (
    PARTITION BY batch_name, participant_id, sensor_type, imei ORDER BY loan_end DESC, is_open
) = 1
