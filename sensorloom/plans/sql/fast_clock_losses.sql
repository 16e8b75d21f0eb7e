WITH readings AS (
    SELECT msg_offset, fields['device_id'].text AS device_id, reading_time, received_at,
           date_trunc('minute', reading_time) + INTERVAL 65 SECONDS AS closes_at,
           max(reading_time) OVER (ORDER BY msg_offset) AS clock,
           max(least(reading_time, received_at)) OVER (ORDER BY msg_offset) AS fair_clock
    FROM (${converted_fields})
    WHERE reason IS NULL
), setters AS (
    SELECT * FROM readings QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY clock)
)
SELECT setters.device_id, count(*) AS dropped_readings,
       count(DISTINCT lost.device_id) AS affected_devices,
       max(epoch_us(setters.reading_time) - epoch_us(setters.received_at)) / 1e6 AS max_lead_seconds
FROM readings AS lost JOIN setters USING (clock)
WHERE clock >= lost.closes_at AND lost.fair_clock < lost.closes_at
GROUP BY 1
