-- Each message with its top-level fields as a map; the map is null unless it is a strict object.
WITH objects AS (
    ${payload_objects}
), last_repeats AS (
    SELECT msg_offset, field.key,
           arg_max({'type': field.type, 'text': field.value ->> '$'}, field.id) AS content
    FROM objects, json_each(object) AS field
    GROUP BY msg_offset, field.key
), maps AS (
    SELECT msg_offset, map_from_entries(list((key, content))) AS fields
    FROM last_repeats
    WHERE content.type <> 'NULL'
    GROUP BY msg_offset
)
SELECT sensor_messages.*, if(object IS NULL, NULL, coalesce(fields, MAP {})) AS fields
FROM sensor_messages LEFT JOIN objects USING (msg_offset) LEFT JOIN maps USING (msg_offset)
