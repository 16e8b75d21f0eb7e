-- Each message with its non-null fields read as text and as numbers, its time, and any rejection.
WITH marked AS (
    SELECT *, list_transform(map_entries(fields), lambda f: {
        'key': f.key, 'type': f.value.type, 'text': f.value.text,
        'is_numeric': f.value.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR f.value.type = 'VARCHAR'
            AND regexp_full_match(f.value.text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    }) AS entries
    FROM (${message_fields})
), converted AS (
    SELECT * EXCLUDE (fields, entries), map_from_entries(list_transform(entries, lambda f: (f.key, {
        'is_numeric': f.is_numeric,
        'text': if(f.type IN ('OBJECT', 'ARRAY'), '', f.text),
        'number': CASE
            WHEN f.is_numeric OR trim(f.text) IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(f.text AS DOUBLE)
            WHEN f.type = 'BOOLEAN' AND f.text = 'true' THEN 1
            ELSE 0
        END
    }))) AS fields
    FROM marked
)
SELECT *,
    CASE
        WHEN fields['timestamp'] IS NULL THEN received_at
        WHEN fields['timestamp'].number >= 0 AND fields['timestamp'].number < 253402300800000
            THEN epoch_ms(floor(fields['timestamp'].number)::BIGINT) AT TIME ZONE 'UTC'
        ELSE TIMESTAMPTZ '1970-01-01 00:00:00+00'
    END AS reading_time,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN fields IS NULL THEN 'not_json_object'
        WHEN fields['device_id'] IS NULL THEN 'no_device_id'
        WHEN fields['sensor_type'] IS NULL THEN 'no_sensor_type'
    END AS reason
FROM converted
