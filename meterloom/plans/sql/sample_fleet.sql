SELECT reading_id, meter_id, x0 AS global_active_power, x1 AS global_reactive_power, x2 AS global_intensity, voltage
FROM complete
ORDER BY digest, reading_id
LIMIT 500
