SELECT field_name,
       field_name IN ('device_id', 'sensor_type', 'value', 'timestamp', 'location', 'battery_level')
           AS is_parsed,
       count(DISTINCT msg_offset) AS message_count, count(DISTINCT msg_key) AS sender_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT msg_offset, unnest(json_keys(object)) AS field_name FROM (${payload_objects}))
JOIN sensor_messages USING (msg_offset)
GROUP BY field_name
