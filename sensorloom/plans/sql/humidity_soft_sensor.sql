WITH minutes AS (
    SELECT device_id, date_trunc('minute', reading_time) AS minute_start,
           avg(value) FILTER (sensor_type = 'temperature') AS t,
           avg(value) FILTER (sensor_type = 'humidity') AS h
    FROM sensor_readings
    WHERE ${is_normal}
    GROUP BY 1, 2
), lines AS (
    SELECT device_id, count(*) AS training_minutes, regr_slope(h, t) AS slope,
           regr_intercept(h, t) AS intercept
    FROM minutes
    WHERE t IS NOT NULL AND h IS NOT NULL
    GROUP BY 1
    HAVING count(*) >= 5 AND max(t) - min(t) > 0.001
)
SELECT device_id, minute_start, t AS avg_temperature, intercept + slope * t AS estimated_humidity,
       training_minutes
FROM minutes JOIN lines USING (device_id)
WHERE t IS NOT NULL AND h IS NULL
