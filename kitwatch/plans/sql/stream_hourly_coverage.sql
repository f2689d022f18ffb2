-- uses: participant_tokens, export_samples
SELECT
    participant_id, token, CAST(local_time AS DATE) AS date,
    CAST(hour(local_time) AS INTEGER) AS hour, count(*) AS measurements
FROM participant_tokens
JOIN export_samples USING (token)
GROUP BY ALL
