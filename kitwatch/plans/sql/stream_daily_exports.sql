-- uses: daily_exports_consolidate
SELECT * FROM daily_exports_consolidate
