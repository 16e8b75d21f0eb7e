SELECT msg_offset, msg_key, payload, received_at, reason
FROM (${converted_fields})
WHERE reason IS NOT NULL
