WITH kept AS (
    SELECT device_id, sensor_type, reading_time AS t0, arg_max(value, reading_id) AS v0
    FROM sensor_readings
    WHERE isfinite(value)
    GROUP BY 1, 2, 3
), segments AS (
    SELECT *, lead(t0) OVER series AS t1, lead(v0) OVER series AS v1
    FROM kept
    WINDOW series AS (PARTITION BY device_id, sensor_type ORDER BY t0)
), grid AS (
    SELECT *, date_trunc('minute', t0) + to_minutes(unnest(range(11))) AS grid_time FROM segments
)
SELECT device_id, sensor_type, grid_time,
       if(grid_time = t0, v0,
          v0 + (v1 - v0) * (epoch_us(grid_time) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0))
       ) AS grid_value,
       grid_time <> t0 AS interpolated
FROM grid
WHERE grid_time = t0 OR grid_time > t0 AND grid_time < t1 AND t1 <= t0 + INTERVAL 10 MINUTES
