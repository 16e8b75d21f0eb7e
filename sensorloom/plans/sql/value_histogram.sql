WITH buckets AS (
    SELECT sensor_type, date_trunc('hour', reading_time) AS hour_start,
           CASE
               WHEN isnan(value) THEN 21 WHEN value < 0 THEN -1 WHEN value > 100 THEN 20
               WHEN value = 100 THEN 19 ELSE floor(value / 5)
           END::INT AS bucket_number,
           count(*) AS reading_count
    FROM sensor_readings
    GROUP BY 1, 2, 3
)
SELECT *,
       reading_count / sum(reading_count) OVER (PARTITION BY sensor_type, hour_start) AS hour_share
FROM buckets
