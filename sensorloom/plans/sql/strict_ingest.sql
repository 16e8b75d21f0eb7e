WITH first_bad AS (SELECT * FROM (${rejected_messages}) ORDER BY msg_offset LIMIT 1)
SELECT EXISTS (FROM first_bad) AS failed, (SELECT msg_offset FROM first_bad) AS failed_offset,
       (SELECT payload FROM first_bad) AS failed_payload, count(*) AS readings_written,
       count(*) FILTER ${is_anomaly} AS anomaly_count, max(msg_offset) AS last_good_offset
FROM (${parse_messages})
WHERE coalesce(msg_offset < (SELECT msg_offset FROM first_bad), true)
