-- uses: daily_records
SELECT * EXCLUDE (samples) FROM daily_records
