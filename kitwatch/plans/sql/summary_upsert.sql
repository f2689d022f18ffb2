-- uses: daily_exports_consolidate
SELECT *
FROM daily_exports_consolidate
WHERE token IS NOT NULL AND calendar_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY token, calendar_date
    ORDER BY sample_entries DESC NULLS LAST, file_date DESC, file_name DESC,
        steps DESC NULLS LAST, start_epoch DESC NULLS LAST
) = 1
