SELECT device_id, sensor_type, min(reading_time) AS first_time, max(reading_time) AS latest_time,
       last(value ORDER BY reading_time, reading_id) AS latest_value,
       last(battery_level ORDER BY reading_time, reading_id) AS battery_level,
       last(location ORDER BY reading_time, reading_id) FILTER (location IS NOT NULL) AS location,
       count(*) AS reading_count
FROM sensor_readings
GROUP BY 1, 2
