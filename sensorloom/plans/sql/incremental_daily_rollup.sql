SELECT device_id, sensor_type, event_time::DATE AS event_date, ${merged_statistics}
FROM (${current_aggregates})
GROUP BY 1, 2, 3
