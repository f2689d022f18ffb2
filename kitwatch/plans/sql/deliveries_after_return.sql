-- uses: loan_files
WITH later_days AS (
    SELECT
        batch_name, participant_id, sensor_type, imei, loan_end, file_date, count(*) AS day_files,
        row_number() OVER (
            PARTITION BY batch_name, participant_id, sensor_type, imei ORDER BY file_date) AS place
    FROM device_loans
    JOIN device_inventory USING (family, imei)
    WHERE NOT is_open AND sent_at < loan_end AND file_date > CAST(loan_end AS DATE)
        AND file_path NOT IN (SELECT file_path FROM loan_files)
    GROUP BY batch_name, participant_id, sensor_type, imei, loan_end, file_date
)
SELECT
    batch_name, participant_id, sensor_type, imei, loan_end,
    min(file_date) AS first_date, max(file_date) AS last_date,
    count(*) AS days, CAST(sum(day_files) AS BIGINT) AS files
FROM later_days
WHERE file_date - CAST(place AS INTEGER) = CAST(loan_end AS DATE)
GROUP BY ALL
