-- uses: loan_dates
WITH held AS (
    SELECT DISTINCT family, imei, batch_name, participant_id, date
    FROM loan_dates
    WHERE imei ~ '^\d{15}$'
)
SELECT
    family, imei,
    a.batch_name AS batch_a, a.participant_id AS participant_a,
    b.batch_name AS batch_b, b.participant_id AS participant_b,
    min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS shared_days
FROM held a
JOIN held b USING (family, imei, date)
WHERE (a.batch_name, a.participant_id) < (b.batch_name, b.participant_id)
GROUP BY ALL
