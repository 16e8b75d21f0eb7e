WITH states AS (
    SELECT device_id, sensor_type, ${is_anomaly} AS is_down,
           lag(${is_anomaly}, 1, false) OVER series AS was_down,
           least(
               epoch_us(lead(reading_time, 1, reading_time) OVER series) - epoch_us(reading_time),
               300000000
           ) AS held
    FROM sensor_readings
    WHERE NOT isnan(value)
    WINDOW series AS (${series_order})
)
SELECT device_id, sensor_type, count(*) FILTER (is_down AND NOT was_down) AS failure_count,
       sum(if(is_down, 0, held)) / 1e6 AS up_seconds,
       sum(if(is_down, held, 0)) / 1e6 AS down_seconds,
       up_seconds / nullif(failure_count, 0) AS seconds_between_failures,
       down_seconds / nullif(failure_count, 0) AS seconds_to_recovery,
       up_seconds / nullif(up_seconds + down_seconds, 0) AS up_share
FROM states
GROUP BY 1, 2
