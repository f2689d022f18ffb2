-- uses: loan_day_status, daily_sample_totals
WITH days AS (
    SELECT
        batch_name, participant_id, date,
        count(DISTINCT s.sensor_type) FILTER (status = 'present') = 3 AS all_sensors,
        max(present) = 1 AS worn,
        count(*) FILTER (NOT all_sensors)
            OVER (PARTITION BY batch_name, participant_id ORDER BY date) AS breaks_so_far
    FROM (SELECT DISTINCT batch_name, participant_id, date FROM loan_dates)
    LEFT JOIN loan_day_status s USING (batch_name, participant_id, date)
    LEFT JOIN daily_sample_totals USING (participant_id, date)
    GROUP BY batch_name, participant_id, date
), runs AS (
    SELECT *, count(*) FILTER (all_sensors)
        OVER (PARTITION BY batch_name, participant_id, breaks_so_far) AS run_length
    FROM days
)
SELECT
    batch_name, participant_id, count(date) AS kit_days,
    count(*) FILTER (all_sensors) AS all_sensor_days,
    count(*) FILTER (all_sensors AND worn) AS all_four_days,
    coalesce(max(run_length), 0) AS longest_run
FROM (SELECT DISTINCT batch_name, participant_id FROM device_loans)
LEFT JOIN runs USING (batch_name, participant_id)
GROUP BY batch_name, participant_id
