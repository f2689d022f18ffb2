-- uses: roster_build
SELECT DISTINCT batch_name, participant_id, email, sent_at, returned_at, d.*
FROM roster_build, LATERAL (VALUES
    ('static', 'air', static_imei, static_code),
    ('dynamic', 'air', dynamic_imei, dynamic_code),
    ('gps', 'track', gps_imei, gps_code)
) d (sensor_type, family, imei, short_code)
WHERE participant_id IS NOT NULL
