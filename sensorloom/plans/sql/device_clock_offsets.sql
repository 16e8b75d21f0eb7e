WITH devices AS (
    SELECT fields['device_id'].text AS device_id, count(*) AS n,
           list_sort(list(
               epoch_ms(date_trunc('millisecond', received_at)) - epoch_ms(reading_time)
           )) AS delays
    FROM (${converted_fields})
    WHERE reason IS NULL AND fields['timestamp'] IS NOT NULL
    GROUP BY 1
)
SELECT device_id, n AS message_count, delays[1] AS min_delay_ms,
       delays[(n + 1) // 2] AS median_delay_ms, delays[(95 * n + 99) // 100] AS p95_delay_ms,
       delays[n] AS max_delay_ms, len(list_filter(delays, lambda d: d < 0)) AS ahead_count
FROM devices
