-- uses: loan_day_status
WITH days AS (
    SELECT
        if(sensor_type = 'gps', 'track', 'air') AS family, date,
        count(DISTINCT imei) AS on_loan,
        count(DISTINCT imei) FILTER (status = 'present') AS delivering
    FROM loan_day_status
    GROUP BY ALL
), compared AS (
    SELECT
        *, delivering / on_loan AS share,
        (SELECT sum(p.delivering) / sum(p.on_loan)
         FROM days p
         WHERE p.family = d.family AND d.date - p.date BETWEEN 1 AND 7) AS prior_share
    FROM days d
)
SELECT *, coalesce(delivering = 0 AND prior_share >= 0.25, false) AS outage
FROM compared
