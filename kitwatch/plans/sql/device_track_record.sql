-- uses: loan_day_status
WITH outcomes AS (
    SELECT
        if(sensor_type = 'gps', 'track', 'air') AS family, imei, participant_id,
        min(date) AS sent_at,
        count(*) FILTER (status = 'present') AS present,
        count(*) FILTER (status = 'missing') AS missing
    FROM loan_day_status
    GROUP BY batch_name, participant_id, sensor_type, imei
)
SELECT
    family, imei, count(*) AS loans, count(DISTINCT participant_id) AS holders,
    CAST(sum(present) AS BIGINT) AS present_days, CAST(sum(missing) AS BIGINT) AS missing_days,
    count(*) FILTER (present = 0) AS silent_loans,
    count(*) FILTER (NOT EXISTS (
        FROM outcomes w
        WHERE w.family = o.family AND w.imei = o.imei AND w.present > 0 AND w.sent_at >= o.sent_at
    )) AS silent_streak,
    rank() OVER (PARTITION BY family ORDER BY sum(missing) DESC) AS worst_rank
FROM outcomes o
GROUP BY family, imei
