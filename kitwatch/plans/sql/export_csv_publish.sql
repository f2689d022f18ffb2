-- uses: export_records
WITH types AS (
    SELECT unnest([
        'dailies', 'daily', 'stress', 'pulseox', 'sleep', 'usermetric', 'epoch', 'bodycomposition',
        'respiration']) AS export_type
), records AS (
    SELECT DISTINCT ON (export_type, file_name, file_date, content)
        export_type, file_name, file_date, record
    FROM export_records JOIN types ON contains(lower(file_path), export_type)
    WHERE NOT regexp_matches(file_path, 'processed|extra_export')
        AND file_date >= DATE '2025-03-25'
), cells AS (
    SELECT
        export_type, f.key AS column_name, nullif(f.value ->> '$', '') AS cell,
        CASE f.type WHEN 'OBJECT' THEN len(json_keys(f.value))
                    WHEN 'ARRAY' THEN json_array_length(f.value) END AS entries
    FROM records, json_each(record) f
    WHERE f.key NOT IN ('file_name', 'file_date')
    UNION ALL
    SELECT
        export_type, unnest(['file_name', 'file_date']),
        unnest([file_name, CAST(file_date AS VARCHAR)]), NULL
    FROM types LEFT JOIN records USING (export_type)
)
SELECT
    export_type, column_name,
    (SELECT count(*) FROM records r WHERE r.export_type = cells.export_type) AS snapshot_rows,
    count(cell) AS filled_cells,
    CAST(coalesce(sum(entries), 0) AS BIGINT) AS nested_entries,
    count(DISTINCT cell) FILTER (entries IS NULL) AS plain_values,
    max(cell) FILTER (entries IS NULL) AS max_value
FROM cells
GROUP BY export_type, column_name
