SELECT meter_id, reading_day, global_active_power AS peak_power, reading_ts AS peak_ts,
       voltage AS voltage_at_peak, avg(global_active_power) OVER day AS avg_power,
       CASE WHEN peak_power > 0 THEN avg_power / peak_power END AS load_factor
FROM readings
WHERE reading_ts IS NOT NULL AND global_active_power IS NOT NULL
WINDOW day AS (PARTITION BY meter_id, reading_day)
QUALIFY row_number() OVER (day ORDER BY global_active_power DESC, reading_ts, reading_id) = 1
