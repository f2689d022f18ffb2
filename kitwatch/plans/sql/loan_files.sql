-- uses: device_loans, device_inventory
SELECT batch_name, participant_id, sensor_type, imei, file_path, file_date, first_stored_at
FROM device_loans
JOIN device_inventory USING (family, imei)
WHERE file_date >= sent_at AND file_date < loan_end
