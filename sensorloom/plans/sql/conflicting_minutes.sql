SELECT device_id, sensor_type, date_trunc('minute', event_time) AS minute_start,
       count(*) AS current_rows, max(insert_seq) AS last_insert_seq,
       arg_max(reading_count, insert_seq) AS reading_count,
       list_sum(list(reading_count ORDER BY insert_seq)[:-2])::BIGINT AS surplus_readings
FROM (${current_aggregates})
GROUP BY 1, 2, 3
HAVING count(*) > 1
