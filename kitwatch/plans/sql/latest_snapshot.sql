WITH snapshots AS (
    SELECT
        snapshot_path, regexp_extract(snapshot_path, '\d{4}-\d\d-\d\d') AS piece,
        if(piece >= '0001', TRY_CAST(piece AS DATE), NULL) AS snapshot_date, count(*) AS row_count
    FROM snapshot_rows
    GROUP BY snapshot_path
)
SELECT snapshot_path, snapshot_date, row_count, snapshot_path IN (
    SELECT snapshot_path
    FROM snapshots
    WHERE snapshot_date IS NOT NULL AND string_split(snapshot_path, '/')[-1] LIKE 'dailies%'
    ORDER BY snapshot_date DESC, snapshot_path
    LIMIT 1
) AS is_latest
FROM snapshots
