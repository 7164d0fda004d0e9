SELECT if(isodow(reading_ts) >= 6, 'weekend', 'weekday') AS day_type, hour_of_day,
       count(global_active_power) AS power_count,
       count(DISTINCT meter_id) FILTER (global_active_power IS NOT NULL) AS meter_count,
       avg(global_active_power) AS avg_power, max(global_active_power) AS max_power
FROM readings
WHERE reading_ts IS NOT NULL
GROUP BY ALL
