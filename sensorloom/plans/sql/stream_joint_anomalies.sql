WITH seconds AS (
    SELECT DISTINCT device_id, sensor_type, date_trunc('second', reading_time) AS second
    FROM sensor_readings
    WHERE ${is_anomaly}
)
SELECT device_id, t.second AS temperature_time, h.second AS humidity_time,
       (epoch(h.second) - epoch(t.second))::BIGINT AS lag_seconds
FROM seconds AS t JOIN seconds AS h USING (device_id)
WHERE t.sensor_type = 'temperature' AND h.sensor_type = 'humidity' AND abs(lag_seconds) <= 10
