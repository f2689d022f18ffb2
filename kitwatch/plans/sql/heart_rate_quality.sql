-- uses: heart_rate_samples
SELECT
    token, CAST(local_time AS DATE) AS date, count(*) AS samples,
    count(*) FILTER (heart_rate < 25 OR heart_rate > 230) AS implausible,
    count(*) FILTER (s.conflicting) AS conflicting,
    min(heart_rate) AS min_rate, max(heart_rate) AS max_rate,
    samples >= 20 AND count(DISTINCT heart_rate) = 1 AS is_stuck,
    NOT is_stuck AND implausible / samples < 0.5 AS is_usable
FROM heart_rate_samples s
GROUP BY token, date
