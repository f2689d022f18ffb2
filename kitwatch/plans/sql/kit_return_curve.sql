-- uses: device_loans
WITH kits AS (
    SELECT batch_name, is_open, CAST(loan_end AS DATE) - sent_at AS duration
    FROM device_loans
    QUALIFY row_number() OVER (
        PARTITION BY batch_name, participant_id ORDER BY loan_end DESC, is_open) = 1
), steps AS (
    SELECT
        batch_name, CAST(d.duration AS INTEGER) AS days_out, count(*) AS at_risk,
        count(*) FILTER (k.duration = d.duration AND NOT is_open) AS returned,
        count(*) FILTER (k.duration = d.duration AND is_open) AS still_open
    FROM (SELECT DISTINCT batch_name, duration FROM kits WHERE duration >= 0) d
    JOIN kits k USING (batch_name)
    WHERE k.duration >= d.duration
    GROUP BY ALL
)
SELECT
    *, product(1 - returned / at_risk) OVER (PARTITION BY batch_name ORDER BY days_out) AS share_out
FROM steps
