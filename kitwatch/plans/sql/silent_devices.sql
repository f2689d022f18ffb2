-- uses: device_loans, device_inventory
SELECT
    batch_name, participant_id, sensor_type, imei,
    CASE WHEN imei IS NULL THEN 'unassigned'
         WHEN (sent_at < loan_end) IS NOT TRUE THEN 'no_loan_days'
         WHEN count(file_path) = 0 THEN 'never_seen'
         ELSE 'outside_loan' END AS reason,
    max(file_date) FILTER (file_date < sent_at) AS last_file_before
FROM device_loans
LEFT JOIN device_inventory USING (family, imei)
GROUP BY batch_name, participant_id, sensor_type, imei, sent_at, loan_end
HAVING count(*) FILTER (file_date >= sent_at AND file_date < loan_end) = 0
