WITH aggregates AS (
    SELECT device_id, sensor_type, count(*) AS n, sum(reading_count) AS readings,
           max(event_time) AS last_event_time
    FROM (${stream_minute_aggregates})
    GROUP BY device_id, sensor_type
), anomalies AS (
    SELECT device_id, sensor_type, count(*) FILTER (sensor_value < 0) AS below,
           count(*) FILTER (sensor_value > 100) AS above
    FROM (${stream_anomalies})
    GROUP BY device_id, sensor_type
)
SELECT device_id, sensor_type, coalesce(n, 0) AS aggregate_rows,
       coalesce(readings, 0)::BIGINT AS aggregated_readings, coalesce(below, 0) AS below_count,
       coalesce(above, 0) AS above_count, last_event_time
FROM aggregates FULL JOIN anomalies USING (device_id, sensor_type)
