SELECT meter_id, reading_ts, count(global_active_power) OVER span AS power_count,
       avg(global_active_power) OVER span AS rolling_power
FROM readings
WHERE reading_ts IS NOT NULL
WINDOW span AS (PARTITION BY meter_id ORDER BY reading_ts RANGE INTERVAL 3599 SECOND PRECEDING)
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts) = 1
