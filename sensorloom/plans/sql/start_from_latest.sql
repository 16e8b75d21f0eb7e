SELECT device_id, sensor_type, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS reading_count, count(*) FILTER ${is_anomaly} AS anomaly_count
FROM (${parse_messages}) AS parsed JOIN sensor_messages USING (msg_offset)
WHERE received_at >= TIMESTAMPTZ '2025-03-05 00:00:30+00'
GROUP BY device_id, sensor_type
