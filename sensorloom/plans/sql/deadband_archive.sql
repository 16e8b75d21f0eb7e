WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT {'id': reading_id, 'at': epoch_us(reading_time), 'level': value} AS point,
           row_number() OVER (${series_order}) AS step,
           dense_rank() OVER (ORDER BY device_id, sensor_type) AS series_id
    FROM sensor_readings
    WHERE isfinite(value)
), walk (series_id, step, anchor) AS (
    SELECT series_id, step, point FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.series_id, n.step,
           if(abs(point.level - anchor.level) > 0.5 OR point.at - anchor.at >= 600000000,
              point, anchor)
    FROM walk JOIN numbered AS n ON n.series_id = walk.series_id AND n.step = walk.step + 1
)
SELECT reading_id, device_id, sensor_type, reading_time, value, represented_count
FROM sensor_readings
JOIN (SELECT anchor.id AS reading_id, count(*) AS represented_count FROM walk GROUP BY 1)
    USING (reading_id)
