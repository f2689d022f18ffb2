-- uses: device_inventory
SELECT i.*, stored_at AS last_stored_at, size_bytes
FROM device_inventory i
JOIN device_listing USING (file_path)
QUALIFY row_number() OVER (
    PARTITION BY file_path ORDER BY stored_at DESC, size_bytes DESC NULLS LAST) = 1
