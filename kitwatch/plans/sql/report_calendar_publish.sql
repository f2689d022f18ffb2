-- uses: report_matrix_publish, loan_dates
SELECT
    batch_name, column_name,
    CAST(row_number() OVER (PARTITION BY batch_name ORDER BY least(m.position, 7), column_name)
        AS INTEGER) AS position,
    coalesce(filled_cells, 0) AS filled_cells,
    max(matrix_rows) OVER (PARTITION BY batch_name) AS matrix_rows
FROM report_matrix_publish m
FULL JOIN (SELECT DISTINCT batch_name, CAST(date AS VARCHAR) AS column_name FROM loan_dates)
    USING (batch_name, column_name)
