-- uses: enrolled, account_tokens
SELECT DISTINCT
    e.batch_name, e.participant_id, e.name, e.email, b.send_date AS sent_at, e.returned_at,
    e.dynamic_imei, e.dynamic_code, e.static_imei, e.static_code,
    t.gps_code, nullif(t.gps_imei, '') AS gps_imei, a.token
FROM enrolled e
LEFT JOIN study_batches b ON b.batch_name = e.batch_name
LEFT JOIN trackers t ON t.gps_code = e.gps_barcode
LEFT JOIN account_tokens a ON a.participant_id = e.participant_id
