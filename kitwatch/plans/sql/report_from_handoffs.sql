-- uses: completeness_report
SELECT * FROM completeness_report
