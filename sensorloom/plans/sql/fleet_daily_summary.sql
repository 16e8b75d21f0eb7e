SELECT ['day_type', 'day', 'type', 'all'][1 + grouping(event_date, sensor_type)] AS grain,
       event_date, sensor_type, count(DISTINCT device_id) AS device_count, ${merged_statistics}
FROM (SELECT *, event_time::DATE AS event_date FROM (${current_aggregates}))
WHERE isfinite(min_value) AND isfinite(max_value) AND isfinite(avg_value)
GROUP BY CUBE (event_date, sensor_type)
