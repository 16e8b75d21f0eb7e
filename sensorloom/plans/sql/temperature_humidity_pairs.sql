SELECT t.reading_id, t.device_id, t.reading_time, t.value AS temperature,
       h.reading_id AS humidity_id, h.reading_time AS humidity_time, h.value AS humidity
FROM (FROM sensor_readings WHERE sensor_type = 'temperature') AS t
LEFT JOIN (FROM sensor_readings WHERE sensor_type = 'humidity') AS h
  ON t.device_id = h.device_id
 AND epoch_us(h.reading_time) BETWEEN epoch_us(t.reading_time) - 30000000
                                  AND epoch_us(t.reading_time) + 30000000
QUALIFY row_number() OVER (
    PARTITION BY t.reading_id
    ORDER BY abs(epoch_us(h.reading_time) - epoch_us(t.reading_time)), h.reading_time, h.reading_id
) = 1
