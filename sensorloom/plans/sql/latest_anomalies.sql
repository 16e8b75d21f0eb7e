SELECT row_number() OVER (
           ORDER BY anomaly_time DESC, device_id, sensor_type, sensor_value, threshold_min,
                    threshold_max, anomaly_reason
       )::INT AS row_rank, *
FROM stored_anomalies
QUALIFY row_rank <= 10
