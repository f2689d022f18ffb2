-- uses: published_records
WITH fields AS (
    SELECT export_type, f.key AS field, f.value, nullif(f.value ->> '$', '') AS cell
    FROM published_records, json_each(record) f
    WHERE f.key NOT IN ('file_name', 'file_date')
), sourced AS (
    SELECT 'json' AS read_from, export_type, field, value AS written FROM fields
    UNION ALL
    SELECT 'csv', export_type, field,
        CAST(if(json_valid(cell) AND cell ~ '(?s)true|false|[-0-9][-+.eE0-9]*|[\[{].*',
            cell, CAST(to_json(cell) AS VARCHAR)) AS JSON)
    FROM fields
), classified AS (
    SELECT
        *, nullif(json_type(written), 'NULL') AS type,
        if(type LIKE '%BIGINT', TRY_CAST(written ->> '$' AS BIGINT), NULL) AS whole,
        if(type LIKE '%BIGINT' OR type = 'DOUBLE',
            TRY_CAST(written ->> '$' AS DOUBLE), NULL) AS number,
        (SELECT count(*) FROM json_tree(written) t
            WHERE t.type NOT IN ('OBJECT', 'ARRAY', 'NULL')) AS leaves
    FROM sourced
)
SELECT
    read_from, export_type, field,
    CASE WHEN count(type) = 0 THEN 'text'
         WHEN count(whole) = count(type) THEN 'integer'
         WHEN count(number) = count(type) THEN 'number'
         WHEN min(type) = max(type) AND min(type) <> 'VARCHAR' THEN lower(min(type))
         ELSE 'text' END AS kind,
    (SELECT count(*) FROM published_records r WHERE r.export_type = classified.export_type)
        AS table_rows,
    count(type) AS filled_cells,
    CAST(if(kind IN ('object', 'array'), sum(leaves), count(type)) AS BIGINT) AS leaf_values,
    if(kind = 'integer', max(whole), NULL) AS max_integer,
    if(kind = 'number', max(number), NULL) AS max_number
FROM classified
GROUP BY read_from, export_type, field
