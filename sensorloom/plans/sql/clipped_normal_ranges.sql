WITH RECURSIVE passes (device_id, sensor_type, pass, size, kept) AS (
    SELECT device_id, sensor_type, 0, count(*), list(value)
    FROM sensor_readings
    WHERE isfinite(value)
    GROUP BY 1, 2
    UNION ALL
    SELECT device_id, sensor_type, pass + 1, size,
           list_filter(kept, lambda v: abs(v - mean) <= 3 * deviation + 0.000001) AS remaining
    FROM (
        SELECT *, list_avg(kept) AS mean, coalesce(list_stddev_samp(kept), 0) AS deviation
        FROM passes
    )
    WHERE pass < 10 AND len(remaining) < len(kept)
)
SELECT device_id, sensor_type, pass AS rounds, len(kept) AS kept_count,
       size - len(kept) AS discarded_count, list_avg(kept) AS normal_avg,
       list_min(kept) AS normal_min, list_max(kept) AS normal_max
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY device_id, sensor_type)
