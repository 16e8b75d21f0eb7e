WITH recomputed AS (
    SELECT date_trunc('second', arg_max(reading_time, reading_id)) AS event_time,
           device_id, sensor_type, ${value_statistics}
    FROM sensor_readings
    GROUP BY device_id, sensor_type, date_trunc('minute', reading_time)
), stored AS (${current_aggregates})
SELECT recomputed.*, if(insert_seq IS NULL, 'inserted', 'replaced') AS outcome
FROM recomputed LEFT JOIN stored USING (event_time, device_id, sensor_type)
UNION ALL BY NAME
SELECT * EXCLUDE (insert_seq), 'kept' AS outcome
FROM stored ANTI JOIN recomputed USING (event_time, device_id, sensor_type)
