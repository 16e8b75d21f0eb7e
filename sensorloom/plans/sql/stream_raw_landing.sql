WITH landed AS (
    SELECT * EXCLUDE (reading_id) FROM sensor_readings
    UNION ALL BY NAME
    SELECT * EXCLUDE (msg_offset) FROM (${parse_messages})
)
SELECT * REPLACE (date_trunc('second', reading_time) AS reading_time)
FROM landed
WHERE date_trunc('second', reading_time) + INTERVAL 24 HOURS > TIMESTAMPTZ '2025-03-05 06:00:00+00'
