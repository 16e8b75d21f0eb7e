WITH stored AS (
    SELECT date_trunc('second', reading_time) AS second,
           second + INTERVAL 24 HOURS > TIMESTAMPTZ '2025-03-04 18:00:00+00' AS stays
    FROM sensor_readings
)
SELECT second::DATE AS reading_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_kept,
       count(*) FILTER (NOT stays) AS rows_removed, min(second) FILTER (stays) AS oldest_kept
FROM stored
GROUP BY 1
