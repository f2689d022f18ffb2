-- uses: device_loans
SELECT
    b.batch_name, b.participant_id, b.sensor_type, b.imei, b.sent_at,
    h.batch_name AS holder_batch, h.participant_id AS holder_id, h.sent_at AS out_since
FROM device_loans b
JOIN device_loans h ON h.family = b.family AND h.imei = b.imei
WHERE b.sent_at > DATE '2026-01-30' AND h.sent_at <= DATE '2026-01-30' AND h.is_open
    AND NOT EXISTS (
        SELECT * FROM device_loans later
        WHERE later.family = h.family AND later.imei = h.imei
            AND later.sent_at > h.sent_at AND later.sent_at <= DATE '2026-01-30')
    AND b.imei ~ '^\d{15}$'
WINDOW booking AS (PARTITION BY b.batch_name, b.participant_id, b.sensor_type, b.imei)
QUALIFY row_number() OVER (
    booking ORDER BY h.sent_at DESC, h.batch_name DESC, h.participant_id DESC) = 1
