WITH RECURSIVE anomalies AS (
    SELECT device_id, location, date_trunc('minute', reading_time) AS minute, count(*) AS n
    FROM sensor_readings
    WHERE ${is_anomaly}
    GROUP BY 1, 2, 3
), links AS (
    SELECT DISTINCT a.device_id AS a, b.device_id AS b
    FROM anomalies AS a JOIN anomalies AS b USING (location, minute)
), reached (device_id, other) AS (
    SELECT DISTINCT device_id, device_id FROM anomalies
    UNION
    SELECT device_id, b FROM reached JOIN links ON other = a
)
SELECT device_id, min(other) AS domain_id, count(*) AS domain_size, anomaly_count
FROM reached
JOIN (SELECT device_id, sum(n)::BIGINT AS anomaly_count FROM anomalies GROUP BY 1) USING (device_id)
GROUP BY device_id, anomaly_count
