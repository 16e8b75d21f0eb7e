WITH listed (table_name, row_count, columns) AS (
    VALUES
    ('sensor_raw_readings', (SELECT count(*) FROM sensor_readings), [
        'device_id string', 'sensor_type string', 'value double', 'timestamp timestamp',
        'location string', 'battery_level double']),
    ('sensor_minute_aggregates', (SELECT count(*) FROM stored_aggregates), [
        'event_time timestamp', 'device_id string', 'sensor_type string', 'min_value double',
        'max_value double', 'avg_value double', 'reading_count bigint']),
    ('sensor_anomalies', (SELECT count(*) FROM stored_anomalies), [
        'anomaly_time timestamp', 'device_id string', 'sensor_type string', 'sensor_value double',
        'threshold_min double', 'threshold_max double', 'anomaly_reason string'])
)
SELECT table_name, split_part(unnest(columns), ' ', 1) AS column_name,
       generate_subscripts(columns, 1)::INT AS column_position,
       split_part(unnest(columns), ' ', 2) AS data_type, row_count
FROM listed
