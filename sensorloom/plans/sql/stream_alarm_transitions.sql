WITH agreed AS (
    SELECT reading_id, device_id, sensor_type, reading_time, value,
           if(${is_anomaly}, 'raised', 'cleared') AS transition
    FROM sensor_readings
    WHERE NOT isnan(value)
      AND reading_time + INTERVAL 5 SECONDS < (SELECT max(reading_time) FROM sensor_readings)
    QUALIFY abs(sum(if(${is_anomaly}, 1, -1)) OVER (${series_order} ROWS 2 PRECEDING)) = 3
)
SELECT *
FROM agreed
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (${series_order})
