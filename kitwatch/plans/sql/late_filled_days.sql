-- uses: stream_device_days
SELECT
    batch_name, participant_id, sensor_type, imei, file_date, first_stored_at AS filled_at,
    CAST(len(generate_series(file_date + INTERVAL 31 HOUR, filled_at, INTERVAL 1 DAY)) AS INTEGER)
        AS runs_missed,
    files
FROM stream_device_days
WHERE filled_at >= file_date + INTERVAL 31 HOUR
