-- uses: listed_paths, device_loans
WITH arrivals AS (
    SELECT
        family, imei, stored_at AS last_seen_at, stored_at + INTERVAL 36 HOUR AS alert_at,
        lead(stored_at) OVER (PARTITION BY family, imei ORDER BY stored_at) AS resumed_at
    FROM (SELECT DISTINCT family, imei, stored_at FROM listed_paths)
    WHERE stored_at <= TIMESTAMP '2026-01-30 07:00:00'
)
SELECT *
FROM arrivals a
WHERE (resumed_at IS NULL OR resumed_at > alert_at)
    AND alert_at <= TIMESTAMP '2026-01-30 07:00:00'
    AND EXISTS (
        FROM device_loans l
        WHERE l.family = a.family AND l.imei = a.imei
            AND CAST(alert_at AS DATE) >= sent_at AND CAST(alert_at AS DATE) < loan_end)
