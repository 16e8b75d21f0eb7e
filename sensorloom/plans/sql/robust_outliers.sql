WITH centred AS (
    SELECT reading_id, device_id, sensor_type, reading_time, value,
           median(value) OVER (PARTITION BY device_id, sensor_type) AS median_value
    FROM sensor_readings
    WHERE isfinite(value)
)
SELECT *, median(abs(value - median_value)) OVER (PARTITION BY device_id, sensor_type) AS mad,
       0.6745::DOUBLE * (value - median_value) / mad AS robust_score
FROM centred
QUALIFY mad > 0 AND abs(robust_score) > 3.5
