WITH counts AS (
    SELECT device_id, sensor_type, reading_time::DATE AS reading_date, value, count(*) AS n
    FROM sensor_readings
    WHERE isfinite(value)
    GROUP BY 1, 2, 3, 4
), shifted AS (
    SELECT device_id, sensor_type, reading_date + 1 AS reading_date, value, n AS m FROM counts
), shares AS (
    SELECT device_id, sensor_type, reading_date, sum(n) OVER day::BIGINT AS reading_count,
           sum(m) OVER day::BIGINT AS previous_count,
           coalesce(sum(n) OVER (day ORDER BY value), 0) / reading_count AS today,
           coalesce(sum(m) OVER (day ORDER BY value), 0) / previous_count AS yesterday
    FROM counts FULL JOIN shifted USING (device_id, sensor_type, reading_date, value)
    WINDOW day AS (PARTITION BY device_id, sensor_type, reading_date)
)
SELECT device_id, sensor_type, reading_date, reading_count, previous_count,
       max(abs(today - yesterday)) AS drift
FROM shares
WHERE reading_count > 0 AND previous_count > 0
GROUP BY 1, 2, 3, 4, 5
