WITH moments AS (
    SELECT meter_id, reading_ts, voltage,
           CASE WHEN voltage < 207 THEN 'low' WHEN voltage > 253 THEN 'high' ELSE 'normal' END AS direction
    FROM readings
    WHERE reading_ts IS NOT NULL AND voltage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_at DESC, reading_id DESC) = 1
), marked AS (
    SELECT *, if(direction = lag(direction) OVER meter
                 AND reading_ts <= lag(reading_ts) OVER meter + INTERVAL 30 MINUTE, 0, 1) AS starts
    FROM moments
    WINDOW meter AS (PARTITION BY meter_id ORDER BY reading_ts)
)
SELECT meter_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, direction, count(*) AS moment_count,
       if(direction = 'low', min(voltage), max(voltage)) AS extreme_voltage
FROM (SELECT *, sum(starts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS episode FROM marked)
WHERE direction <> 'normal'
GROUP BY meter_id, episode, direction
