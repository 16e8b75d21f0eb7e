WITH allowances AS (SELECT unnest([0, 5, 30, 60, 300, 3600]) AS allowance_seconds), minutes AS (
    SELECT allowance_seconds, count(*) AS n,
           count(*) FILTER (newest_seen >= minute_end + to_seconds(allowance_seconds)) AS dropped
    FROM (${newest_seen}), allowances
    GROUP BY allowance_seconds, device_id, sensor_type, minute_end
)
SELECT allowance_seconds, coalesce(sum(dropped), 0)::BIGINT AS dropped_readings,
       sum(dropped) / sum(n) AS dropped_share, count(*) FILTER (dropped > 0) AS damaged_minutes,
       count(*) FILTER (dropped = n) AS lost_minutes
FROM allowances LEFT JOIN minutes USING (allowance_seconds)
GROUP BY 1
