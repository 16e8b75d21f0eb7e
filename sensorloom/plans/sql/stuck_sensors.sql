WITH marked AS (
    SELECT *, value = lag(value) OVER series
              AND reading_time <= lag(reading_time) OVER series + INTERVAL 5 MINUTES AS goes_on
    FROM sensor_readings
    WHERE isfinite(value)
    WINDOW series AS (${series_order})
), started AS (
    SELECT *, last_value(if(goes_on, NULL, reading_id) IGNORE NULLS) OVER (${series_order})
                  AS first_reading_id
    FROM marked
)
SELECT first_reading_id, device_id, sensor_type, min(value) AS stuck_value,
       min(reading_time) AS start_time, max(reading_time) AS end_time, count(*) AS reading_count
FROM started
GROUP BY 1, 2, 3
HAVING reading_count >= 5 AND end_time >= start_time + INTERVAL 60 SECONDS
