WITH reported AS (
    SELECT device_id, sensor_type, date_trunc('minute', anomaly_time) AS minute, count(*) AS n,
           count(*) - count(DISTINCT anomaly) AS repeats
    FROM stored_anomalies AS anomaly
    GROUP BY 1, 2, 3
), aggregated AS (
    SELECT device_id, sensor_type, date_trunc('minute', event_time) AS minute,
           bool_and(${is_normal}) AS is_normal, bool_or(${is_anomaly}) AS is_breach
    FROM (SELECT *, unnest([min_value, max_value]) AS value FROM (${current_aggregates}))
    GROUP BY 1, 2, 3
)
SELECT device_id, sensor_type, minute::DATE AS audit_date,
       coalesce(sum(n), 0)::BIGINT AS anomaly_rows,
       coalesce(sum(repeats), 0)::BIGINT AS repeated_rows,
       count(n) FILTER (NOT is_normal) AS confirmed_minutes,
       count(n) FILTER (is_normal) AS contradicted_minutes,
       count(n) FILTER (is_normal IS NULL) AS unaggregated_minutes,
       count(*) FILTER (n IS NULL) AS unreported_minutes
FROM reported FULL JOIN aggregated USING (device_id, sensor_type, minute)
WHERE n IS NOT NULL OR is_breach
GROUP BY 1, 2, 3
