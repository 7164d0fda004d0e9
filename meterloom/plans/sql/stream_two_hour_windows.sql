SELECT meter_id, window_start, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       avg(global_active_power) FILTER (NOT late) AS avg_power,
       avg(voltage) FILTER (NOT late) AS avg_voltage,
       min(voltage) FILTER (NOT late) AS min_voltage
FROM (SELECT *, time_bucket(INTERVAL 2 HOUR, reading_ts) AS window_start,
             received_at > window_start + INTERVAL 26 HOUR AS late
      FROM readings WHERE reading_ts IS NOT NULL)
GROUP BY ALL
