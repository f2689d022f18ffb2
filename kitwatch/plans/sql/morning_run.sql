-- uses: device_overview, stream_hourly_coverage
SELECT * FROM device_overview
UNION ALL BY NAME
SELECT
    batch_name, participant_id, 'garmin' AS sensor_type,
    count(DISTINCT date) AS total_files_present,
    coalesce(array_to_string(list_sort(list(DISTINCT date)), ','), '') AS days
FROM (SELECT DISTINCT batch_name, participant_id FROM device_overview)
LEFT JOIN stream_hourly_coverage USING (participant_id)
GROUP BY batch_name, participant_id
