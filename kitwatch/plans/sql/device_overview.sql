-- uses: device_file_counts
SELECT c.*, coalesce(days, '') AS days
FROM device_file_counts c
LEFT JOIN (
    SELECT
        batch_name, participant_id, sensor_type,
        array_to_string(list_sort(list(DISTINCT file_date)), ',') AS days
    FROM loan_files
    GROUP BY ALL
) USING (batch_name, participant_id, sensor_type)
