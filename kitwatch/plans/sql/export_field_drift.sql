-- uses: all_exports_consolidate
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY export_type) AS total FROM all_exports_consolidate
)
SELECT
    export_type, f.key AS field,
    CASE WHEN f.type = 'VARCHAR' THEN 'string'
         WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(f.type) END AS json_type,
    count(*) AS records, count(*) / max(total) AS share,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM records, json_each(record) f
GROUP BY ALL
