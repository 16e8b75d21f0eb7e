WITH moves AS (
    SELECT *, location IS DISTINCT FROM lag(location) OVER device AS has_moved
    FROM sensor_readings
    WHERE location IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY reading_time, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (has_moved) OVER device AS stay_number
    FROM moves
    WINDOW device AS (PARTITION BY device_id ORDER BY reading_time, reading_id)
)
SELECT device_id, stay_number, location, min(reading_time) AS valid_from,
       lead(min(reading_time)) OVER (PARTITION BY device_id ORDER BY stay_number) AS valid_to,
       count(*) AS reading_count
FROM numbered
GROUP BY 1, 2, 3
