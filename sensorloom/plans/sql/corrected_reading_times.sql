WITH stamps AS (
    SELECT msg_offset, fields['device_id'].text AS device_id, reading_time, received_at,
           epoch_ms(reading_time) AS sent,
           epoch_ms(date_trunc('millisecond', received_at)) AS received
    FROM (${converted_fields})
    WHERE reason IS NULL AND fields['timestamp'] IS NOT NULL
), devices AS (
    SELECT device_id, list_sort(list(received - sent))[(count(*) + 1) // 2] AS median_delay
    FROM stamps
    WHERE abs(received - sent) <= 86400000
    GROUP BY 1
), judged AS (
    SELECT *, CASE
        WHEN abs(received - sent) <= 86400000 THEN if(abs(median_delay) > 5000, 'offset', NULL)
        WHEN abs(received - sent * 1000) <= 86400000 THEN 'seconds'
        ELSE 'receipt'
    END AS correction
    FROM stamps LEFT JOIN devices USING (device_id)
)
SELECT msg_offset, device_id, reading_time, received_at,
       epoch_ms(CASE correction
           WHEN 'offset' THEN sent + median_delay WHEN 'seconds' THEN sent * 1000 ELSE received
       END) AT TIME ZONE 'UTC' AS corrected_time,
       correction
FROM judged
WHERE correction IS NOT NULL
