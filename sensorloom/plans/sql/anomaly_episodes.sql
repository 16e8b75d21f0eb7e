WITH labelled AS (
    SELECT *, CASE WHEN value < 0 THEN 'Below Threshold' WHEN value > 100 THEN 'Above Threshold' END
                  AS anomaly_reason
    FROM sensor_readings
    WHERE NOT isnan(value)
), marked AS (
    SELECT *, anomaly_reason = lag(anomaly_reason) OVER series
              AND reading_time <= lag(reading_time) OVER series + INTERVAL 5 MINUTES AS goes_on
    FROM labelled
    WINDOW series AS (${series_order})
), started AS (
    SELECT *, last_value(if(goes_on, NULL, reading_id) IGNORE NULLS) OVER (${series_order})
                  AS first_reading_id
    FROM marked
)
SELECT first_reading_id, device_id, sensor_type, anomaly_reason, min(reading_time) AS start_time,
       max(reading_time) AS end_time, arg_max(value, abs(value)) AS peak_value,
       count(*) AS reading_count
FROM started
WHERE anomaly_reason IS NOT NULL
GROUP BY 1, 2, 3, 4
