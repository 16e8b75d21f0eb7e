WITH gaps AS (
    SELECT device_id, sensor_type,
           epoch_ms(reading_time) - epoch_ms(lag(reading_time) OVER (${series_order})) AS gap
    FROM sensor_readings
    QUALIFY gap BETWEEN 1 AND 300000
), series AS (
    SELECT device_id, sensor_type, list_sort(list(gap))[(count(*) + 1) // 2] AS usual
    FROM gaps
    GROUP BY 1, 2
)
SELECT device_id, sensor_type, usual / 1000 AS interval_seconds, count(*) AS interval_count,
       sum(greatest((2 * gap + usual) // (2 * usual) - 1, 0))::BIGINT AS missed_reports,
       interval_count / (interval_count + missed_reports) AS delivered_share
FROM gaps JOIN series USING (device_id, sensor_type)
GROUP BY 1, 2, 3
