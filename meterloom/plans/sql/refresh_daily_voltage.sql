SELECT meter_id, reading_day, count(*) AS reading_count, count(voltage) AS voltage_count,
       avg(voltage) AS avg_voltage, max(received_at) AS last_received_at
FROM readings
WHERE reading_day IS NOT NULL
GROUP BY ALL
