SELECT device_id, sensor_type, date_trunc('hour', event_time) AS hour_start,
       max(event_time) AS event_time, ${merged_statistics}, count(*) AS minute_rows
FROM (${current_aggregates})
GROUP BY 1, 2, 3
