-- uses: loan_files
SELECT
    CAST(run_time AS DATE) AS run_date, l.batch_name, l.participant_id, l.sensor_type, l.imei,
    count(file_path) AS total_files_present, count(DISTINCT file_date) AS days_present,
    max(file_date) AS last_file_date
FROM generate_series(
    TIMESTAMP '2026-01-23 07:00:00', TIMESTAMP '2026-01-30 07:00:00', INTERVAL 1 DAY) r (run_time)
JOIN device_loans l ON sent_at <= run_time
LEFT JOIN loan_files f
    ON f.batch_name = l.batch_name AND f.participant_id = l.participant_id
    AND f.sensor_type = l.sensor_type AND f.imei = l.imei
    AND first_stored_at < run_time AND file_date <= run_time
GROUP BY ALL
