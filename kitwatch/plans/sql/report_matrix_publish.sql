-- uses: completeness_report
WITH cells AS (
    SELECT batch_name, c.*
    FROM completeness_report, LATERAL (VALUES
        (1, 'participant_id', participant_id),
        (2, 'email', email),
        (3, 'imei', imei),
        (4, 'short_code', short_code),
        (5, 'total_files_present', CAST(total_files_present AS VARCHAR)),
        (6, 'sensor_type', sensor_type)
    ) c (place, column_name, cell)
    UNION ALL
    SELECT batch_name, 7, unnest(string_split(days, ',')), 'yes'
    FROM completeness_report
    WHERE days <> ''
)
SELECT
    batch_name, column_name,
    CAST(row_number() OVER (PARTITION BY batch_name ORDER BY place, column_name) AS INTEGER)
        AS position,
    count(cell) AS filled_cells,
    max(count(*)) OVER (PARTITION BY batch_name) AS matrix_rows
FROM cells
GROUP BY batch_name, place, column_name
