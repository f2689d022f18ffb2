-- uses: loan_files, inventory_upsert
SELECT
    batch_name, participant_id, sensor_type, f.imei, f.file_date, count(*) AS files,
    count(*) FILTER (bool_or(size_bytes IS DISTINCT FROM 0))
        OVER (PARTITION BY batch_name, participant_id, sensor_type, f.imei) AS usable_days
FROM loan_files f
JOIN inventory_upsert USING (file_path)
GROUP BY batch_name, participant_id, sensor_type, f.imei, f.file_date
QUALIFY bool_and(size_bytes IS NOT DISTINCT FROM 0)
