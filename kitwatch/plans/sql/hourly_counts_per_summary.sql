-- uses: newest_entries, participant_tokens
SELECT DISTINCT
    participant_id, token, CAST(local_time AS DATE) AS date,
    CAST(hour(local_time) AS INTEGER) AS hour, count(reading) AS measurements
FROM participant_tokens
JOIN newest_entries USING (token)
GROUP BY participant_id, token, summary, date, hour
