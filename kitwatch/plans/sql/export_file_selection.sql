WITH dated AS (
    SELECT
        file_path, regexp_extract(file_path, '\d{4}-\d\d-\d\d') AS piece,
        if(piece >= '0001', TRY_CAST(piece AS DATE), NULL) AS file_date
    FROM export_files
)
SELECT
    file_path, string_split(file_path, '/')[-1] AS file_name, file_date,
    CASE WHEN file_date IS NULL THEN 'undated'
         WHEN file_date < DATE '2025-03-25' THEN 'too_early'
         WHEN contains(file_path, 'processed') THEN 'excluded'
         WHEN contains(file_path, 'extra_export') THEN 'excluded'
         WHEN NOT contains(lower(file_path), 'dailies') THEN 'other_type'
         ELSE 'selected' END AS decision
FROM dated
