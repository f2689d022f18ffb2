-- uses: device_loans
SELECT l.*, CAST(midnight AS DATE) AS date
FROM device_loans l,
    unnest(generate_series(sent_at, DATE '2026-01-30', INTERVAL 1 DAY)) AS d (midnight)
WHERE midnight < loan_end
