-- uses: completeness_report
WITH roles AS (
    SELECT DISTINCT
        batch_name, participant_id, sensor_type,
        [CAST(d AS DATE) - send_date + 1 FOR d IN string_split(days, ',') IF d <> ''] AS numbers
    FROM completeness_report
    LEFT JOIN study_batches USING (batch_name)
)
SELECT
    batch_name, participant_id, sensor_type,
    if(1 IN numbers, 'yes', NULL) AS day_1, if(2 IN numbers, 'yes', NULL) AS day_2,
    if(3 IN numbers, 'yes', NULL) AS day_3, if(4 IN numbers, 'yes', NULL) AS day_4,
    if(5 IN numbers, 'yes', NULL) AS day_5, if(6 IN numbers, 'yes', NULL) AS day_6,
    if(7 IN numbers, 'yes', NULL) AS day_7, if(8 IN numbers, 'yes', NULL) AS day_8,
    CAST(len([n FOR n IN numbers IF (n BETWEEN 1 AND 8) IS NOT TRUE]) AS INTEGER) AS other_days
FROM roles
