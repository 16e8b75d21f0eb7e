WITH raw AS (
    SELECT device_id, sensor_type, date_trunc('minute', reading_time) AS minute, count(*) AS r
    FROM sensor_readings
    GROUP BY 1, 2, 3
), stored AS (
    SELECT device_id, sensor_type, date_trunc('minute', event_time) AS minute,
           sum(reading_count) AS s
    FROM (${current_aggregates})
    GROUP BY 1, 2, 3
)
SELECT device_id, sensor_type, minute::DATE AS audit_date,
       count(*) FILTER (r = s) AS matching_minutes, count(*) FILTER (r <> s) AS differing_minutes,
       count(*) FILTER (s IS NULL) AS raw_only_minutes,
       count(*) FILTER (r IS NULL) AS stored_only_minutes,
       coalesce(sum(r), 0)::BIGINT AS raw_readings, coalesce(sum(s), 0)::BIGINT AS stored_readings
FROM raw FULL JOIN stored USING (device_id, sensor_type, minute)
GROUP BY 1, 2, 3
