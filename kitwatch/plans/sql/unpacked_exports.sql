WITH paths AS (
    SELECT file_path, coalesce(strlen(body), 0) AS size_bytes, string_split(file_path, '/') AS parts
    FROM export_files
), storable AS (
    FROM paths
    WHERE NOT contains(file_path, ':')
        AND len([s FOR s IN parts IF s[1] IN ('', '.', '_') OR strlen(s) > 255]) = 0
)
SELECT file_path, size_bytes
FROM storable
WHERE file_path NOT IN (
    SELECT array_to_string(parts[:n], '/') FROM storable, unnest(range(1, len(parts))) t (n))
