WITH means AS (
    SELECT location, sensor_type, date_trunc('minute', reading_time) AS minute, device_id,
           avg(value) AS mean
    FROM sensor_readings
    WHERE ${is_normal} AND location IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT location, sensor_type, a.device_id AS device_a, b.device_id AS device_b,
       count(*) AS shared_minutes,
       if(least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) < 0.000001, NULL,
          corr(a.mean, b.mean)) AS correlation
FROM means AS a JOIN means AS b USING (location, sensor_type, minute)
WHERE a.device_id < b.device_id
GROUP BY 1, 2, 3, 4
HAVING shared_minutes >= 5
