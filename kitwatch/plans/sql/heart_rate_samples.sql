-- uses: newest_entries
SELECT
    token, sample_epoch, local_time, max(reading) AS heart_rate,
    count(DISTINCT reading) > 1 AS conflicting
FROM newest_entries
WHERE reading IS NOT NULL
GROUP BY ALL
