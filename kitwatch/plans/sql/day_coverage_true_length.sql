-- uses: heart_rate_samples, participant_tokens
WITH instants AS (
    SELECT DISTINCT participant_id, CAST(local_time AS DATE) AS date, sample_epoch
    FROM participant_tokens
    JOIN heart_rate_samples USING (token)
), placed AS (
    SELECT
        *,
        epoch_ms(timezone('Europe/Amsterdam', CAST(date AS TIMESTAMP))) // 1000 AS day_start,
        epoch_ms(timezone('Europe/Amsterdam', CAST(date + 1 AS TIMESTAMP))) // 1000 AS day_end,
        lag(sample_epoch) OVER (PARTITION BY participant_id, date ORDER BY sample_epoch) AS previous
    FROM instants
)
SELECT
    participant_id, date, CAST((day_end - day_start) // 3600 AS INTEGER) AS day_hours,
    CAST(count(DISTINCT (sample_epoch - day_start) // 3600) AS INTEGER) AS covered_hours,
    covered_hours / day_hours AS coverage,
    greatest(max(sample_epoch - coalesce(previous, day_start)), day_end - max(sample_epoch))
        AS longest_gap
FROM placed
GROUP BY participant_id, date, day_start, day_end
