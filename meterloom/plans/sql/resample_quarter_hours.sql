WITH holds AS (
    SELECT meter_id, global_active_power AS power, reading_ts AS held_from,
           least(lead(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts),
                 reading_ts + INTERVAL 30 MINUTE) AS held_until
    FROM latest_deliveries
), parts AS (
    SELECT meter_id, power,
           time_bucket(INTERVAL 15 MINUTE, held_from) + step * INTERVAL 15 MINUTE AS interval_start,
           date_diff('second', greatest(held_from, interval_start),
                     least(held_until, interval_start + INTERVAL 15 MINUTE)) AS held
    FROM holds, range(3) AS steps(step)
)
SELECT meter_id, interval_start, sum(held)::INT AS covered_seconds,
       sum(power * held) / sum(held) AS avg_power, sum(power * held) / 3.6 AS energy_wh
FROM parts
WHERE power IS NOT NULL AND held > 0
GROUP BY meter_id, interval_start
