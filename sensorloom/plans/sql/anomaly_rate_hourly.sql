WITH readings AS (
    SELECT sensor_type, date_trunc('hour', event_time) AS hour_start, sum(reading_count) AS r
    FROM (${current_aggregates})
    GROUP BY 1, 2
), anomalies AS (
    SELECT sensor_type, date_trunc('hour', anomaly_time) AS hour_start, count(*) AS a
    FROM stored_anomalies
    GROUP BY 1, 2
), hours AS (
    SELECT sensor_type, hour_start, coalesce(r, 0)::BIGINT AS reading_count,
           coalesce(a, 0) AS anomaly_count
    FROM readings FULL JOIN anomalies USING (sensor_type, hour_start)
)
SELECT *, anomaly_count / nullif(reading_count, 0) AS anomaly_rate,
       sum(anomaly_count) OVER day / nullif(sum(reading_count) OVER day, 0) AS trailing_rate
FROM hours
WINDOW day AS (PARTITION BY sensor_type ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
