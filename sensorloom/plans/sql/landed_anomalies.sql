SELECT date_trunc('second', reading_time) AS anomaly_time, device_id, sensor_type,
       value AS sensor_value, 0::DOUBLE AS threshold_min, 100::DOUBLE AS threshold_max,
       if(value < 0, 'Below Threshold', 'Above Threshold') AS anomaly_reason
FROM sensor_readings
WHERE ${is_anomaly}
