WITH RECURSIVE scored AS MATERIALIZED (
    SELECT *, row_number() OVER (${series_order}) AS step,
           dense_rank() OVER (ORDER BY device_id, sensor_type) AS series_id,
           (value - avg(value) OVER series) / stddev_samp(value) OVER series AS z
    FROM sensor_readings
    WHERE ${is_normal}
    WINDOW series AS (PARTITION BY device_id, sensor_type)
    QUALIFY min(value) OVER series < max(value) OVER series
), sums (series_id, step, up, down, up_before, down_before) AS (
    SELECT DISTINCT series_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM scored
    UNION ALL
    SELECT s.series_id, s.step, greatest(0, up + z - 0.5), greatest(0, down - z - 0.5), up, down
    FROM sums JOIN scored AS s ON s.series_id = sums.series_id AND s.step = sums.step + 1
)
SELECT reading_id, device_id, sensor_type, reading_time,
       if(up > 5 AND up_before <= 5, 'up', 'down') AS direction,
       if(direction = 'up', up, down) AS cumulative_sum
FROM scored JOIN sums USING (series_id, step)
WHERE up > 5 AND up_before <= 5 OR down > 5 AND down_before <= 5
