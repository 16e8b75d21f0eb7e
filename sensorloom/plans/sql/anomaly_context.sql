WITH normal AS (
    SELECT *
    FROM (${current_aggregates})
    WHERE min_value BETWEEN 0 AND 100 AND max_value BETWEEN 0 AND 100
      AND NOT isnan(min_value + max_value)
), joined AS (
    SELECT a.*, event_time, avg_value, reading_count,
           anomaly_time <= event_time + INTERVAL 24 HOURS AS is_recent
    FROM stored_anomalies AS a ASOF LEFT JOIN normal AS n
      ON a.device_id = n.device_id AND a.sensor_type = n.sensor_type AND anomaly_time > event_time
)
SELECT anomaly_time, device_id, sensor_type, sensor_value,
       if(is_recent, event_time, NULL) AS normal_time, if(is_recent, avg_value, NULL) AS normal_avg,
       if(is_recent, reading_count, NULL) AS normal_count
FROM joined
