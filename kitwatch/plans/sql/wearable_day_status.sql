-- uses: loan_dates, daily_sample_totals
WITH kit_dates AS (
    SELECT DISTINCT batch_name, participant_id, date
    FROM loan_dates
    WHERE participant_id IN (SELECT participant_id FROM participant_tokens WHERE token IS NOT NULL)
), days AS (
    SELECT k.*, true AS in_loan, coalesce(measurements, 0) AS measurements
    FROM kit_dates k
    LEFT JOIN daily_sample_totals USING (participant_id, date)
    UNION ALL
    SELECT NULL, participant_id, date, false, measurements
    FROM daily_sample_totals
    ANTI JOIN kit_dates USING (participant_id, date)
    WHERE date IS NOT NULL
)
SELECT *, if(measurements >= 1, 'present', 'missing') AS status
FROM days
