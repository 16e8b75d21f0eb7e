SELECT reading_id, device_id, sensor_type, reading_time, newest_seen,
       (epoch_us(newest_seen) - epoch_us(reading_time)) / 1e6 AS behind_seconds,
       newest_seen >= minute_end + INTERVAL 5 SECONDS AS dropped
FROM (${newest_seen})
WHERE newest_seen > reading_time + INTERVAL 5 SECONDS
