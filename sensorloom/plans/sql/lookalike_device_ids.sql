WITH devices AS (
    SELECT device_id, count(*) AS reading_count, min(reading_time) AS first_time,
           max(reading_time) AS last_time
    FROM sensor_readings
    GROUP BY 1
)
SELECT device_id,
       first_value(device_id) OVER (alike ORDER BY reading_count DESC, device_id) AS main_device_id,
       count(*) OVER alike AS spelling_count, reading_count, first_time, last_time
FROM devices
WINDOW alike AS (PARTITION BY lower(trim(device_id, ' ')))
QUALIFY spelling_count > 1
