WITH pairs AS (
    SELECT meter_id, reading_ts AS gap_start,
           lead(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS gap_end
    FROM (SELECT DISTINCT meter_id, reading_ts FROM readings
          WHERE reading_ts IS NOT NULL AND global_active_power IS NOT NULL)
)
SELECT pairs.meter_id, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds,
       count(reading_id) AS placeholder_rows
FROM pairs
LEFT JOIN (SELECT * FROM readings WHERE global_active_power IS NULL) AS holes
       ON holes.meter_id = pairs.meter_id AND reading_ts > gap_start AND reading_ts < gap_end
GROUP BY ALL
HAVING gap_seconds > 3600 OR placeholder_rows > 0
