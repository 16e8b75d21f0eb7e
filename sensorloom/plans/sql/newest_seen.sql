SELECT *, date_trunc('minute', reading_time) + INTERVAL 1 MINUTE AS minute_end,
       max(reading_time) OVER (
           ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen
FROM sensor_readings
