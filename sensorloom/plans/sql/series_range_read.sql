SELECT date_trunc('minute', event_time) AS minute_start, min_value, max_value, avg_value,
       reading_count, 'stored' AS origin
FROM stored_aggregates
WHERE device_id = 'rig-0001' AND sensor_type = 'temperature'
  AND event_time >= '2025-02-24 00:00:00+00' AND event_time < '2025-03-03 00:00:00+00'
QUALIFY insert_seq = max(insert_seq) OVER (PARTITION BY minute_start)
UNION ALL
SELECT date_trunc('minute', reading_time), ${value_statistics}, 'raw'
FROM sensor_readings
WHERE device_id = 'rig-0001' AND sensor_type = 'temperature'
  AND reading_time >= '2025-03-03 00:00:00+00' AND reading_time < '2025-03-04 12:00:00+00'
GROUP BY 1
