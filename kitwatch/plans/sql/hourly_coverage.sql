-- uses: heart_rate_samples, participant_tokens
WITH counted AS (
    SELECT
        participant_id, token, CAST(local_time AS DATE) AS date, hour(local_time) AS hour,
        count(*) AS samples
    FROM participant_tokens
    JOIN heart_rate_samples USING (token)
    GROUP BY ALL
)
SELECT
    participant_id, token, date, CAST(hour AS INTEGER) AS hour,
    coalesce(samples, 0) AS measurements
FROM (SELECT DISTINCT participant_id, token, date, unnest(range(24)) AS hour FROM counted)
LEFT JOIN counted USING (participant_id, token, date, hour)
UNION ALL BY NAME
(SELECT participant_id FROM participant_tokens EXCEPT SELECT participant_id FROM counted)
