-- uses: newest_summaries, participant_tokens
SELECT
    participant_id, token, count(DISTINCT calendar_date) AS days_reported,
    min(min(calendar_date)) OVER (PARTITION BY participant_id) AS min_date,
    max(max(calendar_date)) OVER (PARTITION BY participant_id) AS max_date
FROM participant_tokens
LEFT JOIN newest_summaries USING (token)
GROUP BY participant_id, token
