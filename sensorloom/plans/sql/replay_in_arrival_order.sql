WITH readings AS (
    SELECT *, date_trunc('minute', reading_time) + INTERVAL 65 SECONDS AS closes_at,
           max(reading_time) OVER (ORDER BY msg_offset) AS clock,
           max(reading_time) OVER () AS final_clock
    FROM (${parse_messages})
)
SELECT date_trunc('second', arg_max(reading_time, msg_offset)) AS event_time,
       device_id, sensor_type, ${value_statistics}
FROM readings
WHERE clock < closes_at AND closes_at <= final_clock
GROUP BY device_id, sensor_type, closes_at
