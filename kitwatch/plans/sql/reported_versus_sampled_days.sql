-- uses: heart_rate_samples, participant_tokens
WITH reported AS (
    SELECT token, calendar_date AS date, count(*) AS n FROM newest_summaries GROUP BY ALL
), sampled AS (
    SELECT token, CAST(local_time AS DATE) AS date, count(*) AS n
    FROM heart_rate_samples
    GROUP BY ALL
)
SELECT
    participant_id, token, date, if(s.n IS NULL, 'reported_only', 'sampled_only') AS kind,
    coalesce(r.n, 0) AS summaries, coalesce(s.n, 0) AS samples
FROM reported r
FULL JOIN sampled s USING (token, date)
JOIN participant_tokens USING (token)
WHERE date IS NOT NULL AND (r.n IS NULL OR s.n IS NULL)
