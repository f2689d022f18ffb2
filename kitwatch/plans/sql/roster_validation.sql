-- uses: enrolled, return_times
WITH checked AS (
    SELECT e.*, send_date, returned,
        (SELECT count(DISTINCT nullif(gps_imei, '')) FROM trackers WHERE gps_code = gps_barcode)
            AS tracker_count
    FROM enrolled e
    LEFT JOIN study_batches USING (batch_name)
    LEFT JOIN return_times USING (returned_at)
), issues AS (
    SELECT batch_name, participant_id, issue
    FROM checked, LATERAL (VALUES
        ('no_participant_id', participant_id IS NULL),
        ('no_email', email IS NULL),
        ('unknown_batch', send_date IS NULL),
        ('bad_imei', static_imei !~ '^\d{15}$' OR dynamic_imei !~ '^\d{15}$'),
        ('same_imei', static_imei = dynamic_imei),
        ('unknown_barcode', gps_barcode IS NOT NULL AND tracker_count = 0),
        ('ambiguous_barcode', tracker_count > 1),
        ('unreadable_return', returned_at IS NOT NULL AND returned IS NULL),
        ('return_before_send', returned < send_date)
    ) i (issue, found)
    WHERE found
    UNION ALL
    SELECT nullif(batch_name, ''), nullif(participant_id, ''), 'unclear_consent'
    FROM enrolment
    WHERE participates <> 'Ja' AND lower(trim(participates, ' ')) = 'ja'
)
SELECT batch_name, participant_id, issue, count(*) AS enrolment_rows
FROM issues
GROUP BY ALL
