-- uses: daily_sample_totals
SELECT
    participant_id, 'garmin' AS sensor_type, count(*) FILTER (present = 1) AS total_files_present,
    coalesce(string_agg(date, ',' ORDER BY date) FILTER (present = 1), '') AS days
FROM daily_sample_totals
GROUP BY participant_id
