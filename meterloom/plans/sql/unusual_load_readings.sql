SELECT reading_id, meter_id, hour_of_day, global_active_power AS active_power,
       avg(global_active_power) OVER hour AS usual_power,
       (active_power - usual_power) / stddev_samp(global_active_power) OVER hour AS z_score
FROM readings
WHERE hour_of_day IS NOT NULL AND global_active_power IS NOT NULL
WINDOW hour AS (PARTITION BY meter_id, hour_of_day)
QUALIFY count(*) OVER hour >= 30 AND min(active_power) OVER hour < max(active_power) OVER hour
    AND abs(z_score) > 3
