WITH used AS (
    SELECT location, sensor_type, device_id, hour(reading_time)::INTEGER AS hour_of_day,
           CASE WHEN battery_level > 0 AND battery_level <= 100
                THEN least(floor(battery_level / 20) * 20, 80)::INTEGER END AS battery_band,
           ${is_anomaly} AS is_anomaly
    FROM sensor_readings
    WHERE NOT isnan(value)
), conditions AS (
    SELECT location, sensor_type, hour_of_day, battery_band, count(*) AS reading_count,
           count(*) FILTER (is_anomaly) AS anomaly_count,
           count(DISTINCT device_id) FILTER (is_anomaly) AS device_count
    FROM used
    GROUP BY CUBE (location, sensor_type, hour_of_day, battery_band)
    HAVING grouping(location, sensor_type, hour_of_day, battery_band) < 15
       AND (grouping(location) = 1 OR location IS NOT NULL)
       AND (grouping(battery_band) = 1 OR battery_band IS NOT NULL)
), overall AS (
    SELECT count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies FROM used
)
SELECT conditions.*, (anomaly_count / reading_count) / (anomalies / readings) AS lift
FROM conditions, overall
WHERE anomaly_count >= 10 AND 2 * anomaly_count * readings >= 3 * anomalies * reading_count
