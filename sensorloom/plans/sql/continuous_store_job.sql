WITH readings AS (
    SELECT parsed.*, date_trunc('minute', reading_time) + INTERVAL 65 SECONDS AS closes_at,
           least(date_sub('hour', TIMESTAMPTZ '2025-03-04 18:30:00+00', received_at), 11) AS delivery
    FROM (${parse_messages}) AS parsed JOIN sensor_messages USING (msg_offset)
    WHERE received_at >= TIMESTAMPTZ '2025-03-04 18:30:00+00'
), clocks AS (
    SELECT delivery, max(max(reading_time)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock
    FROM readings
    GROUP BY delivery
), new_minutes AS (
    SELECT device_id, sensor_type,
           date_trunc('second', arg_max(reading_time, msg_offset)) AS event_time,
           count(*) AS reading_count, max(value) AS max_value
    FROM readings JOIN clocks USING (delivery)
    WHERE (clock IS NULL OR closes_at > clock)
      AND closes_at <= (SELECT max(reading_time) FROM readings)
    GROUP BY device_id, sensor_type, closes_at
), landed AS (
    SELECT device_id, sensor_type, reading_time, value FROM sensor_readings
    UNION ALL
    SELECT device_id, sensor_type, reading_time, value FROM readings
), stored (table_name, device_id, sensor_type, stored_time, readings, value) AS (
    SELECT 'sensor_minute_aggregates', * FROM new_minutes
    UNION ALL
    SELECT 'sensor_minute_aggregates', device_id, sensor_type, event_time, reading_count, max_value
    FROM (${current_aggregates}) ANTI JOIN new_minutes USING (device_id, sensor_type, event_time)
    UNION ALL
    SELECT 'sensor_raw_readings', device_id, sensor_type, reading_time, 1, value
    FROM landed
    WHERE date_trunc('second', reading_time) > TIMESTAMPTZ '2025-03-04 06:00:00+00'
    UNION ALL
    SELECT 'sensor_anomalies', device_id, sensor_type, anomaly_time, 1, sensor_value
    FROM stored_anomalies
    UNION ALL
    SELECT 'sensor_anomalies', device_id, sensor_type, reading_time, 1, value
    FROM readings
    WHERE ${is_anomaly}
)
SELECT table_name, device_id, sensor_type, date_trunc('hour', stored_time) AS hour_start,
       count(*) AS row_count, sum(readings)::BIGINT AS reading_count, max(value) AS peak_value
FROM stored
GROUP BY ALL
