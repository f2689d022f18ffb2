SELECT
    *,
    CASE WHEN starts_with(file_path, 'sensors/AIR UNITS/') THEN 'air'
         WHEN starts_with(file_path, 'sensors/TRACK UNITS/') THEN 'track' END AS family,
    nullif(regexp_extract(file_path, '(\d{15})\.txt', 1), '') AS imei,
    regexp_extract(file_path, '\d{4}/\d\d/\d\d/') AS folders,
    if(folders >= '0001', CAST(try_strptime(folders, '%Y/%m/%d/') AS DATE), NULL) AS file_date
FROM device_listing
