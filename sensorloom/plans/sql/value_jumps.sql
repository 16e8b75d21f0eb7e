SELECT reading_id, device_id, sensor_type, reading_time, value,
       lag(value) OVER series AS previous_value, value - previous_value AS value_change,
       (epoch_us(reading_time) - epoch_us(lag(reading_time) OVER series)) / 1e6 AS gap_seconds,
       value_change / nullif(gap_seconds, 0) AS change_per_second
FROM sensor_readings
WHERE isfinite(value)
WINDOW series AS (${series_order})
QUALIFY gap_seconds <= 60 AND abs(value_change) > 10
