SELECT msg_offset, channel AS sensor_type, fields['sensor_id'].text AS device_id,
       fields[channel].number AS value, reading_time
FROM (SELECT *, unnest(['temperature', 'humidity']) AS channel FROM (${converted_fields}))
WHERE fields['device_id'] IS NULL AND fields['sensor_id'] IS NOT NULL
  AND fields[channel] IS NOT NULL
