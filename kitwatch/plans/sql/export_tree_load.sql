SELECT
    file_path, string_split(file_path, '/')[-1] AS file_name,
    strlen(body) AS size_bytes, sha256(body) AS body_sha256
FROM export_files
WHERE body <> ''
    AND NOT contains(file_path, ':')
    AND len([s FOR s IN string_split(file_path, '/') IF s[1] IN ('', '.', '_')]) = 0
