-- The messages whose payload starts with a strict JSON object, each with the text of that object.
WITH pieces AS (
    SELECT *, string_split(ltrim(payload, ' ' || chr(9) || chr(10) || chr(13)), '}') AS pieces
    FROM sensor_messages
), prefixes AS (
    SELECT * EXCLUDE (pieces), list_filter(
        list_transform(range(1, len(pieces)), lambda n: array_to_string(pieces[:n], '}') || '}'),
        lambda prefix: starts_with(prefix, '{') AND json_valid(prefix)
    )[1] AS prefix
    FROM pieces
)
SELECT msg_offset, prefix AS object
FROM prefixes
WHERE NOT regexp_matches(
    regexp_replace(prefix, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
)
