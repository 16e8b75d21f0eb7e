WITH windows AS (
    SELECT *, date_trunc('minute', reading_time) - to_minutes(unnest(range(5))) AS window_start
    FROM sensor_readings
)
SELECT device_id, sensor_type, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
       ${value_statistics}
FROM windows
WHERE window_start + INTERVAL 305 SECONDS <= (SELECT max(reading_time) FROM sensor_readings)
GROUP BY 1, 2, 3
