WITH devices AS (
    SELECT location, date_trunc('hour', reading_time) AS hour_start, device_id, count(*) AS n,
           avg(value) FILTER (sensor_type = 'temperature' AND ${is_normal}) AS temperature,
           avg(value) FILTER (sensor_type = 'humidity' AND ${is_normal}) AS humidity
    FROM sensor_readings
    WHERE location IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT location, hour_start, count(*) AS device_count, sum(n)::BIGINT AS reading_count,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM devices
GROUP BY 1, 2
