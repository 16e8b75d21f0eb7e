SELECT * REPLACE (date_trunc('second', reading_time) AS reading_time) FROM sensor_readings
