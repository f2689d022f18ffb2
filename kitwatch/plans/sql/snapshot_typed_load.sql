-- uses: typed_snapshot_rows
SELECT * EXCLUDE (samples) FROM typed_snapshot_rows
