WITH hours AS (
    SELECT device_id, sensor_type, date_trunc('hour', event_time) AS hour_start,
           sum(avg_value * reading_count) / sum(reading_count) AS avg_value
    FROM (${current_aggregates})
    WHERE isfinite(avg_value) AND reading_count > 0
    GROUP BY 1, 2, 3
)
SELECT now.*, count(past.avg_value) AS baseline_days, avg(past.avg_value) AS baseline_avg,
       min(past.avg_value) AS baseline_min, max(past.avg_value) AS baseline_max
FROM hours AS now LEFT JOIN hours AS past
  ON now.device_id = past.device_id AND now.sensor_type = past.sensor_type
 AND (epoch(now.hour_start) - epoch(past.hour_start)) / 86400 IN (1, 2, 3, 4, 5, 6, 7)
GROUP BY 1, 2, 3, 4
