WITH means AS MATERIALIZED (${quarter_hour_means})
SELECT own.*, median(peer.device_avg) AS peer_median, count(*) AS peer_count
FROM means AS own JOIN means AS peer USING (location, sensor_type, window_start)
WHERE own.device_id <> peer.device_id
GROUP BY 1, 2, 3, 4, 5
HAVING peer_count >= 2
