-- uses: loan_files
WITH quiet AS (
    SELECT
        batch_name, participant_id, sensor_type,
        DATE '2026-01-30' - coalesce(max(file_date), sent_at) AS silence
    FROM device_loans
    LEFT JOIN loan_files USING (batch_name, participant_id, sensor_type, imei)
    WHERE is_open AND imei IS NOT NULL AND sent_at <= DATE '2026-01-28'
    GROUP BY batch_name, participant_id, sensor_type, imei, sent_at
    HAVING count(*) FILTER (file_date >= DATE '2026-01-28') = 0
)
SELECT
    batch_name, participant_id, min(email) AS email,
    array_to_string(list_sort(list(DISTINCT sensor_type)), ',') AS quiet_sensors,
    CAST(max(silence) AS INTEGER) AS silent_days
FROM quiet
JOIN roster_build USING (batch_name, participant_id)
GROUP BY batch_name, participant_id
