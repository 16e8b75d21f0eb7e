WITH minutes AS (
    SELECT device_id, event_time::DATE AS event_date,
           60 * hour(event_time) + minute(event_time) AS m, max(event_time) AS seen
    FROM stored_aggregates
    GROUP BY 1, 2, 3
), gaps AS (
    SELECT *, m - 1 - lag(m, 1, -1) OVER (PARTITION BY device_id, event_date ORDER BY m) AS gap
    FROM minutes
), active AS (
    SELECT device_id, event_date, count(*) AS n, greatest(max(gap), 1439 - max(m)) AS silence,
           max(seen) AS seen
    FROM gaps
    GROUP BY 1, 2
), expected AS (
    SELECT device_id, event_date
    FROM (SELECT device_id, min(event_date) AS first_day FROM active GROUP BY 1)
    JOIN (SELECT DISTINCT event_date FROM active) ON event_date >= first_day
)
SELECT device_id, event_date, coalesce(n, 0) AS active_minutes,
       coalesce(silence, 1440) AS longest_silence_minutes,
       max(seen) OVER (PARTITION BY device_id ORDER BY event_date) AS last_seen
FROM expected LEFT JOIN active USING (device_id, event_date)
