-- uses: loan_files
WITH judged AS (
    SELECT
        f.family, f.imei, file_date,
        CASE WHEN file_date IS NULL THEN 'undated'
             WHEN count(sent_at) = 0 THEN 'never_lent'
             WHEN bool_and(file_date < sent_at) THEN 'before_first'
             WHEN bool_and(file_date >= loan_end) THEN 'after_last'
             ELSE 'between_loans' END AS reason
    FROM device_inventory f
    LEFT JOIN device_loans l ON l.family = f.family AND l.imei = f.imei AND sent_at < loan_end
    WHERE file_path NOT IN (SELECT file_path FROM loan_files)
    GROUP BY file_path, f.family, f.imei, file_date
)
SELECT
    family, imei, reason, count(*) AS files,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM judged
GROUP BY ALL
