-- uses: device_loans, daily_sample_totals
WITH kits AS (
    SELECT batch_name, participant_id, sent_at, is_open
    FROM device_loans
    QUALIFY row_number() OVER (
        PARTITION BY batch_name, participant_id ORDER BY loan_end DESC, is_open) = 1
)
SELECT
    batch_name, participant_id, min(email) AS email,
    max(date) FILTER (date <= DATE '2026-01-30') AS last_sampled,
    CAST(DATE '2026-01-30' - greatest(last_sampled, k.sent_at) AS INTEGER) AS silent_days
FROM kits k
JOIN roster_build USING (batch_name, participant_id)
JOIN daily_sample_totals USING (participant_id)
WHERE is_open AND k.sent_at <= DATE '2026-01-28'
GROUP BY batch_name, participant_id, k.sent_at
HAVING count(token) > 0 AND (last_sampled >= DATE '2026-01-28') IS NOT TRUE
