WITH located AS (
    SELECT location, date_trunc('minute', reading_time) AS minute, device_id,
           ${is_anomaly} AS is_anomaly
    FROM sensor_readings
    WHERE location IS NOT NULL
), affected AS (
    SELECT location, minute,
           epoch(minute) / 60 - row_number() OVER (PARTITION BY location ORDER BY minute) AS island
    FROM located
    GROUP BY 1, 2
    HAVING count(DISTINCT device_id) FILTER (is_anomaly)
           > greatest(1, count(DISTINCT device_id) / 2)
)
SELECT location, min(minute) AS start_time, max(minute) + INTERVAL 1 MINUTE AS end_time,
       count(DISTINCT device_id) AS device_count, count(*) AS anomaly_count
FROM located JOIN affected USING (location, minute)
WHERE is_anomaly
GROUP BY location, island
