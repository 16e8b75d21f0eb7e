SELECT location, sensor_type, time_bucket(INTERVAL 15 MINUTES, reading_time) AS window_start,
       device_id, avg(value) AS device_avg
FROM sensor_readings
WHERE ${is_normal} AND location IS NOT NULL
GROUP BY 1, 2, 3, 4
