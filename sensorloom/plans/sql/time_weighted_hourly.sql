WITH holds AS (
    SELECT *, least(lead(reading_time) OVER (${series_order}), reading_time + INTERVAL 5 MINUTES)
                  AS hold_end
    FROM sensor_readings
    WHERE isfinite(value)
), hours AS (
    SELECT *, date_trunc('hour', reading_time) + to_hours(unnest([0, 1])) AS hour_start FROM holds
), parts AS (
    SELECT *, epoch_us(least(hold_end, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(reading_time, hour_start)) AS held
    FROM hours
)
SELECT device_id, sensor_type, hour_start, sum(held) / 1e6 AS covered_seconds,
       sum(value * held) / sum(held) AS weighted_avg,
       sum(if(${is_anomaly}, held, 0)) / 1e6 AS out_of_range_seconds
FROM parts
WHERE held > 0
GROUP BY 1, 2, 3
