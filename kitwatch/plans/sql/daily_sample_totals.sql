-- uses: hourly_coverage
SELECT
    participant_id, date, CAST(coalesce(sum(h.measurements), 0) AS BIGINT) AS measurements,
    CAST(count(DISTINCT hour) FILTER (h.measurements > 0) AS INTEGER) AS hours_with_data,
    if(sum(h.measurements) >= 1, 1, 0) AS present
FROM hourly_coverage h
GROUP BY participant_id, date
