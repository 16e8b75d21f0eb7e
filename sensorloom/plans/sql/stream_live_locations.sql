SELECT location, sensor_type, date_trunc('minute', reading_time) AS window_start,
       count(*) AS reading_count, count(*) FILTER ${is_anomaly} AS anomaly_count,
       avg(value) FILTER ${is_normal} AS normal_avg
FROM sensor_readings
WHERE location IS NOT NULL
GROUP BY 1, 2, 3
