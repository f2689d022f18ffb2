-- uses: export_records
WITH published AS (
    SELECT DISTINCT
        snapshot_date, file_date, file_name, content,
        len(json_keys(record, 'timeOffsetHeartRateSamples')) AS entries
    FROM export_records
    JOIN export_files USING (file_path)
    JOIN (VALUES
        (DATE '2026-01-28', DATE '2025-03-25'),
        (DATE '2026-01-29', DATE '2026-01-22'),
        (DATE '2026-01-30', DATE '2025-03-25')
    ) runs (snapshot_date, start_date)
        ON stored_at < snapshot_date + INTERVAL 7 HOUR AND file_date >= start_date
    WHERE decision = 'selected'
)
SELECT
    snapshot_date, file_date, count(*) AS records, count(DISTINCT file_name) AS files,
    CAST(coalesce(sum(entries), 0) AS BIGINT) AS sample_entries
FROM published
GROUP BY ALL
