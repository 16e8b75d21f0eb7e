WITH marked AS (
    SELECT *, reading_time <= lag(reading_time) OVER device + INTERVAL 2 MINUTES AS goes_on
    FROM sensor_readings
    WINDOW device AS (PARTITION BY device_id ORDER BY reading_time)
), started AS (
    SELECT *, max(if(goes_on, NULL, reading_time)) OVER device AS session_start
    FROM marked
    WINDOW device AS (PARTITION BY device_id ORDER BY reading_time)
)
SELECT device_id, session_start, max(reading_time) AS last_time, count(*) AS reading_count,
       count(*) FILTER ${is_anomaly} AS anomaly_count
FROM started
GROUP BY 1, 2
HAVING last_time + INTERVAL 125 SECONDS <= (SELECT max(reading_time) FROM sensor_readings)
