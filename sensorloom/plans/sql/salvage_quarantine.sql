WITH quarantined AS (
    ${rejected_messages}
), mended AS (
    WITH sensor_messages AS (
        SELECT msg_offset, msg_key, received_at, reason = 'not_json_object' AS was_cut_off,
               if(was_cut_off, regexp_replace(payload, ',[^,]*\z', '}'), payload) AS payload
        FROM quarantined
    )
    FROM (${converted_fields})
)
SELECT msg_offset, coalesce(fields['device_id'].text, msg_key) AS device_id,
       fields['sensor_type'].text AS sensor_type, fields['value'].number AS value, reading_time,
       fields['location'].text AS location,
       coalesce(fields['battery_level'].number, 0) AS battery_level, was_cut_off,
       fields['device_id'] IS NULL AS id_from_key
FROM mended
WHERE device_id IS NOT NULL AND sensor_type IS NOT NULL
  AND fields['value'].is_numeric AND fields['timestamp'].is_numeric
