SELECT sensor_type, threshold::INT AS threshold, count(*) AS reading_count,
       count(*) FILTER (value < threshold) AS readings_below,
       count(*) FILTER (value > threshold AND NOT isnan(value)) AS readings_above,
       count(DISTINCT device_id) FILTER (value < threshold) AS devices_below,
       count(DISTINCT device_id) FILTER (value > threshold AND NOT isnan(value)) AS devices_above
FROM (SELECT *, unnest(range(-20, 151, 10)) AS threshold FROM sensor_readings)
GROUP BY 1, 2
