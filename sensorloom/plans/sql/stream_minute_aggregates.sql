WITH readings AS (SELECT *, date_trunc('minute', reading_time) AS minute FROM (${parse_messages}))
SELECT date_trunc('second', arg_max(reading_time, msg_offset)) AS event_time,
       device_id, sensor_type, ${value_statistics}
FROM readings
WHERE minute + INTERVAL 65 SECONDS <= (SELECT max(reading_time) FROM readings)
GROUP BY device_id, sensor_type, minute
