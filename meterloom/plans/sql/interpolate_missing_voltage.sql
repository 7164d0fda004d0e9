WITH known AS (
    SELECT meter_id, reading_ts AS ts, avg(voltage) AS volts
    FROM readings
    WHERE reading_ts IS NOT NULL AND voltage IS NOT NULL
    GROUP BY ALL
)
SELECT reading_id, hole.meter_id, reading_ts, a.ts AS before_ts, b.ts AS after_ts,
       CASE WHEN a.ts = b.ts THEN a.volts
            WHEN b.ts <= a.ts + INTERVAL 60 MINUTE
            THEN a.volts + (b.volts - a.volts) * epoch(reading_ts - a.ts) / epoch(b.ts - a.ts)
       END AS estimated_voltage
FROM (SELECT * FROM readings WHERE reading_ts IS NOT NULL AND voltage IS NULL) AS hole
ASOF LEFT JOIN known AS a ON a.meter_id = hole.meter_id AND a.ts <= reading_ts
ASOF LEFT JOIN known AS b ON b.meter_id = hole.meter_id AND b.ts >= reading_ts
