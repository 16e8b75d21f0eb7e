SELECT event_time, device_id, sensor_type, min_value, max_value, avg_value, reading_count,
       insert_seq, count(*) OVER versions AS version_count
FROM stored_aggregates
WINDOW versions AS (PARTITION BY device_id, sensor_type, event_time)
QUALIFY insert_seq = max(insert_seq) OVER versions
