WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (${series_order}) AS step,
           dense_rank() OVER (ORDER BY device_id, sensor_type) AS series_id
    FROM sensor_readings
    WHERE ${is_normal}
), averages (series_id, step, smoothed_value) AS (
    SELECT series_id, step, value FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.series_id, n.step, 0.2 * value + 0.8 * smoothed_value
    FROM averages AS a JOIN numbered AS n ON n.series_id = a.series_id AND n.step = a.step + 1
)
SELECT reading_id, device_id, sensor_type, reading_time, value, smoothed_value
FROM numbered JOIN averages USING (series_id, step)
