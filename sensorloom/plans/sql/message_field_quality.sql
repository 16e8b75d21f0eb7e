WITH named AS (
    SELECT fields, unnest(['value', 'timestamp', 'battery_level']) AS field_name
    FROM (${converted_fields})
    WHERE reason IS NULL
)
SELECT fields['device_id'].text AS device_id, field_name, count(*) AS message_count,
       count(*) FILTER (fields[field_name] IS NULL) AS missing_count,
       count(*) FILTER (fields[field_name].is_numeric) AS numeric_count,
       count(*) FILTER (NOT fields[field_name].is_numeric) AS other_count
FROM named
GROUP BY 1, 2
