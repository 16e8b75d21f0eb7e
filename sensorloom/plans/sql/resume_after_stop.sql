WITH readings AS (
    SELECT parsed.*, received_at < TIMESTAMPTZ '2025-03-05 00:00:30+00' AS is_early,
           date_trunc('minute', reading_time) + INTERVAL 65 SECONDS AS closes_at
    FROM (${parse_messages}) AS parsed JOIN sensor_messages USING (msg_offset)
), judged AS (
    SELECT *, if(closes_at <= (SELECT max(reading_time) FROM readings WHERE is_early), 1, 2) AS run
    FROM readings
    WHERE closes_at <= (SELECT max(reading_time) FROM readings)
)
SELECT date_trunc('second', arg_max(reading_time, msg_offset)) AS event_time,
       device_id, sensor_type, ${value_statistics}, run AS run_number
FROM judged
WHERE is_early OR run = 2
GROUP BY device_id, sensor_type, closes_at, run
