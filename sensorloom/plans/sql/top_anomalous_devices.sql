WITH devices AS (
    SELECT anomaly_time::DATE AS anomaly_date, device_id, count(*) AS anomaly_count,
           count(*) FILTER (anomaly_reason = 'Below Threshold') AS below_count,
           count(*) FILTER (anomaly_reason = 'Above Threshold') AS above_count
    FROM (SELECT DISTINCT * FROM stored_anomalies)
    GROUP BY 1, 2
)
SELECT anomaly_date,
       row_number() OVER (day ORDER BY anomaly_count DESC, device_id)::INT AS device_rank,
       device_id, anomaly_count, below_count, above_count,
       anomaly_count / sum(anomaly_count) OVER day AS day_share
FROM devices
WINDOW day AS (PARTITION BY anomaly_date)
QUALIFY device_rank <= 10
