-- uses: export_samples
WITH paused AS (
    SELECT *, sample_epoch - lag(sample_epoch) OVER (PARTITION BY token ORDER BY sample_epoch)
        AS pause
    FROM export_samples
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY token ORDER BY sample_epoch)
        AS session
    FROM paused
)
SELECT token, min(sample_epoch) AS first_epoch, max(sample_epoch) AS last_epoch, count(*) AS samples
FROM numbered
GROUP BY token, session
