SELECT reading_id, device_id, sensor_type,
       time_bucket(INTERVAL 15 MINUTES, reading_time) AS bucket_start, reading_time, value,
       row_number() OVER (bucket ORDER BY reading_time, reading_id) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY reading_time DESC, reading_id) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY value, reading_id) = 1 AS is_min,
       row_number() OVER (bucket ORDER BY value DESC, reading_id) = 1 AS is_max
FROM sensor_readings
WHERE isfinite(value)
WINDOW bucket AS (PARTITION BY device_id, sensor_type, bucket_start)
QUALIFY is_first OR is_last OR is_min OR is_max
