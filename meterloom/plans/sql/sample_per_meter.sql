SELECT reading_id, meter_id,
       (row_number() OVER (PARTITION BY meter_id ORDER BY digest, reading_id))::INT AS sample_rank,
       x0 AS global_active_power, x1 AS global_reactive_power, x2 AS global_intensity, voltage
FROM complete
QUALIFY sample_rank <= 500
