WITH stored AS (
    SELECT device_id, sensor_type, anomaly_time, sensor_value, count(*) AS copies
    FROM stored_anomalies
    GROUP BY ALL
)
SELECT * FROM stored_anomalies
UNION ALL
SELECT found.*
FROM (${landed_anomalies}) AS found
LEFT JOIN stored USING (device_id, sensor_type, anomaly_time, sensor_value)
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_type, anomaly_time, sensor_value)
        > coalesce(copies, 0)
