PARTITION BY device_id, sensor_type ORDER BY reading_time, reading_id
