SELECT device_id, sensor_type, date_trunc('minute', reading_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, max(reading_time) AS latest_time,
       arg_max(reading_time, reading_id) AS last_arrival_time, ${value_statistics}
FROM sensor_readings
GROUP BY 1, 2, 3
