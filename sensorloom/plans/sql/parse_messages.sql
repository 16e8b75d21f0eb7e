SELECT msg_offset, fields['device_id'].text AS device_id, fields['sensor_type'].text AS sensor_type,
       coalesce(fields['value'].number, 0) AS value, reading_time,
       fields['location'].text AS location,
       coalesce(fields['battery_level'].number, 0) AS battery_level
FROM (${converted_fields})
WHERE reason IS NULL
