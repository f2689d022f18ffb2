-- uses: device_inventory
SELECT
    family, imei, file_date, count(*) AS files,
    median(files) OVER (PARTITION BY family) AS family_median,
    median(files) OVER (PARTITION BY family, imei) AS device_median,
    if(device_median > 5 * family_median, 'chronic', 'burst') AS kind
FROM device_inventory
WHERE file_date IS NOT NULL
GROUP BY family, imei, file_date
QUALIFY files > 5 * family_median
