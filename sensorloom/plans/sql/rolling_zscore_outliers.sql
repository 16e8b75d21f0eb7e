SELECT reading_id, device_id, sensor_type, reading_time, value,
       count(*) OVER baseline AS baseline_count, avg(value) OVER baseline AS baseline_avg,
       stddev_samp(value) OVER baseline AS baseline_stddev,
       (value - baseline_avg) / baseline_stddev AS z_score
FROM sensor_readings
WHERE ${is_normal}
WINDOW baseline AS (
    PARTITION BY device_id, sensor_type ORDER BY epoch_us(reading_time)
    RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 10 AND baseline_stddev > 0.001 AND abs(z_score) > 3.000001
