SELECT row_number() OVER (
           ORDER BY event_time DESC, device_id, sensor_type, insert_seq DESC
       )::INT AS row_rank, *
FROM stored_aggregates
QUALIFY row_rank <= 10
