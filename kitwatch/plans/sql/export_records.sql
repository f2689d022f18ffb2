-- uses: export_file_selection, readable_exports
SELECT
    *,
    CAST(json_normalize(record) AS VARCHAR) AS content,
    if(json_type(record, 'userAccessToken') = 'VARCHAR', record ->> 'userAccessToken', NULL)
        AS token
FROM (SELECT file_path, unnest(records) AS record FROM readable_exports)
JOIN export_file_selection USING (file_path)
