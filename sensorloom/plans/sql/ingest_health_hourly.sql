WITH marked AS (
    SELECT *, msg_offset > min(msg_offset) OVER (PARTITION BY payload) AS is_repeat
    FROM (${converted_fields})
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS message_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(reason) AS rejected_count,
       count(payload) FILTER (is_repeat) AS resent_count,
       count(*) FILTER (reason IS NULL AND msg_key IS DISTINCT FROM fields['device_id'].text)
           AS key_mismatch_count
FROM marked
GROUP BY 1
