-- uses: hourly_coverage
SELECT
    CAST(isodow(date) AS INTEGER) AS weekday, hour, count(*) AS slots,
    count(*) FILTER (measurements >= 1) AS covered_slots, covered_slots / slots AS covered_share,
    count(DISTINCT participant_id) FILTER (measurements >= 1) AS participants,
    median(measurements) FILTER (measurements >= 1) AS median_measurements
FROM hourly_coverage
WHERE date IS NOT NULL
GROUP BY weekday, hour
