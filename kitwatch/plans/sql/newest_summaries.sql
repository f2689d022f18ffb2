-- uses: typed_snapshot_rows, latest_snapshot
SELECT *, row_number() OVER () AS summary
FROM typed_snapshot_rows
WHERE snapshot_path IN (SELECT snapshot_path FROM latest_snapshot WHERE is_latest)
