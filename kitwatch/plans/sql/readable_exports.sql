WITH attempts AS (
    SELECT file_path, status, CAST(if(json_valid(text), text, NULL) AS JSON) AS document
    FROM export_files, LATERAL (VALUES
        ('ok', body),
        ('repaired', '[' || regexp_replace(body, '\[\]\s*$', ']'))
    ) a (status, text)
)
SELECT file_path, status, json_extract(document, '$[*]') AS records
FROM attempts
WHERE json_type(document) = 'ARRAY' AND len([r FOR r IN records IF json_type(r) <> 'OBJECT']) = 0
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY status) = 1
