-- uses: morning_run
SELECT * FROM morning_run
