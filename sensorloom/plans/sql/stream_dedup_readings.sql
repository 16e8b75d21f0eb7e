SELECT DISTINCT * EXCLUDE (reading_id) FROM sensor_readings
