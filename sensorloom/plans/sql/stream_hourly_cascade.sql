WITH minutes AS (
    SELECT sensor_type, date_trunc('minute', reading_time) AS minute, device_id, count(*) AS n,
           sum(value) AS total, max(reading_time) AS newest
    FROM sensor_readings
    WHERE isfinite(value)
    GROUP BY 1, 2, 3
)
SELECT sensor_type, date_trunc('hour', minute) AS hour_start, count(*) AS minute_groups,
       sum(n)::BIGINT AS reading_count, sum(total) / sum(n) AS avg_value,
       min(total / n) AS lowest_minute_avg, max(total / n) AS highest_minute_avg
FROM minutes
WHERE hour_start + INTERVAL 3605 SECONDS <= (SELECT max(newest) FROM minutes)
GROUP BY 1, 2
