-- uses: silent_devices, loan_files
WITH similar_devices AS (
    SELECT l.*, d.imei AS suggested_imei, trim(l.imei, ' ') AS typed
    FROM device_loans l
    JOIN silent_devices s USING (batch_name, participant_id, sensor_type, imei)
    JOIN (SELECT DISTINCT family, imei FROM device_inventory) d ON d.family = l.family
    WHERE reason = 'never_seen'
        AND (d.imei = repeat('0', 15 - length(typed)) || typed
            OR levenshtein(d.imei, regexp_replace(typed, '\D', 'x', 'g')) = 1)
)
SELECT
    batch_name, participant_id, sensor_type, s.imei, suggested_imei,
    count(*) AS files, count(DISTINCT file_date) AS days,
    count(*) FILTER (file_path NOT IN (SELECT file_path FROM loan_files)) AS unclaimed_files
FROM similar_devices s
JOIN device_inventory f ON f.family = s.family AND f.imei = suggested_imei
WHERE file_date >= sent_at AND file_date < loan_end
GROUP BY ALL
