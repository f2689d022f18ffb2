-- uses: loan_files
SELECT
    batch_name, participant_id, file_date,
    min(first_stored_at) FILTER (sensor_type = 'dynamic') AS dynamic_at,
    min(first_stored_at) FILTER (sensor_type = 'gps') AS gps_at,
    greatest(dynamic_at, gps_at) AS ready_at
FROM loan_files
GROUP BY batch_name, participant_id, file_date
HAVING dynamic_at IS NOT NULL AND gps_at IS NOT NULL
