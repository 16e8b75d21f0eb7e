WITH ruled AS (
    SELECT reading_id, date_trunc('second', reading_time) AS anomaly_time, device_id, r.sensor_type,
           value AS sensor_value, if(rule_id IS NULL, 0, threshold_min) AS low,
           if(rule_id IS NULL, 100, threshold_max) AS high, rule_id
    FROM sensor_readings AS r LEFT JOIN threshold_rules AS t
      ON r.sensor_type = t.sensor_type AND valid_from <= reading_time
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY valid_from DESC, rule_id DESC) = 1
)
SELECT reading_id, anomaly_time, device_id, sensor_type, sensor_value, low AS threshold_min,
       high AS threshold_max,
       CASE
           WHEN isnan(sensor_value) THEN NULL
           WHEN sensor_value < low AND NOT isnan(low) THEN 'Below Threshold'
           WHEN sensor_value > high THEN 'Above Threshold'
       END AS anomaly_reason,
       rule_id
FROM ruled
WHERE anomaly_reason IS NOT NULL
