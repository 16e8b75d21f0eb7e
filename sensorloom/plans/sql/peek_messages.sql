SELECT * FROM sensor_messages ORDER BY msg_offset LIMIT 5
