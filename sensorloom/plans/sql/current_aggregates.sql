SELECT *
FROM stored_aggregates
QUALIFY insert_seq = max(insert_seq) OVER (PARTITION BY device_id, sensor_type, event_time)
