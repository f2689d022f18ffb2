-- uses: loan_dates, device_inventory
SELECT
    batch_name, participant_id, sensor_type, l.imei, date,
    CAST(date - sent_at + 1 AS INTEGER) AS day_number, count(file_path) AS files,
    if(count(file_path) > 0, 'present', 'missing') AS status
FROM loan_dates l
LEFT JOIN device_inventory f ON f.family = l.family AND f.imei = l.imei AND file_date = date
WHERE l.imei IS NOT NULL
GROUP BY ALL
