-- uses: device_assignments, loan_files
SELECT
    batch_name, participant_id, email, imei, short_code,
    count(DISTINCT file_path) AS total_files_present, sensor_type
FROM device_assignments
LEFT JOIN loan_files USING (batch_name, participant_id, sensor_type, imei)
GROUP BY ALL
