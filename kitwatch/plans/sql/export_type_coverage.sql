-- uses: participant_tokens, all_exports_consolidate
WITH expected AS (
    SELECT *, unnest([
        'daily', 'stress', 'pulseox', 'sleep', 'usermetric', 'epoch', 'bodycomposition',
        'respiration'
    ]) AS export_type
    FROM participant_tokens
)
SELECT
    participant_id, export_type, count(record) AS records,
    count(DISTINCT file_date) AS delivery_days,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM expected
LEFT JOIN all_exports_consolidate USING (token, export_type)
GROUP BY ALL
