-- uses: device_overview, wearable_availability
SELECT * FROM device_overview
UNION ALL BY NAME
SELECT *
FROM (SELECT DISTINCT batch_name, participant_id FROM device_overview)
JOIN wearable_availability USING (participant_id)
