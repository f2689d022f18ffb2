-- uses: loan_files
SELECT
    batch_name, participant_id, sensor_type, imei, file_date,
    count(*) AS files, min(first_stored_at) AS first_stored_at
FROM loan_files
GROUP BY ALL
