WITH marked AS (
    SELECT *, battery_level - lag(battery_level) OVER device > 10 AS is_recharge
    FROM sensor_readings
    WHERE battery_level > 0 AND battery_level <= 100 AND NOT isnan(battery_level)
    WINDOW device AS (PARTITION BY device_id ORDER BY reading_time, reading_id)
), cycles AS (
    SELECT *, count(*) FILTER (is_recharge) OVER device AS cycle,
           (epoch_us(reading_time) - epoch_us(max(reading_time) OVER (PARTITION BY device_id)))
               / 3.6e9 AS hours
    FROM marked
    WINDOW device AS (PARTITION BY device_id ORDER BY reading_time, reading_id)
)
SELECT device_id, min(reading_time) AS cycle_start, max(reading_time) AS last_time,
       count(*) AS reading_count,
       if(last_time >= cycle_start + INTERVAL 10 MINUTES, -regr_slope(battery_level, hours), NULL)
           AS drain_per_hour,
       if(drain_per_hour > 0.01, regr_intercept(battery_level, hours) / drain_per_hour, NULL)
           AS hours_left
FROM cycles
GROUP BY device_id, cycle
QUALIFY cycle = max(cycle) OVER (PARTITION BY device_id)
