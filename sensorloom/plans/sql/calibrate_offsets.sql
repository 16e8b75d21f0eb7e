WITH RECURSIVE passes AS (
    SELECT *, 0 AS pass, 0::DOUBLE AS sensor_offset
    FROM (${quarter_hour_means})
    QUALIFY count(*) OVER (PARTITION BY location, sensor_type, window_start) >= 2
    UNION ALL
    SELECT location, sensor_type, window_start, device_id, device_avg, pass + 1,
           avg(device_avg - level) OVER (PARTITION BY device_id, sensor_type)
    FROM (
        SELECT *, avg(device_avg - sensor_offset)
                      OVER (PARTITION BY location, sensor_type, window_start) AS level
        FROM passes
        WHERE pass < 10
    )
)
SELECT device_id, sensor_type, count(*) AS cell_count, min(sensor_offset) AS sensor_offset
FROM passes
WHERE pass = 10
GROUP BY 1, 2
