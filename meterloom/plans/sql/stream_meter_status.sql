WITH latest AS (
    SELECT meter_id, reading_ts AS latest_ts, voltage AS latest_voltage
    FROM readings
    WHERE reading_ts IS NOT NULL AND voltage IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY reading_ts DESC, received_at DESC, reading_id DESC) = 1
)
SELECT meter_id, count(*) AS reading_count, max(received_at) AS last_received_at, latest_ts, latest_voltage,
       last_received_at < max(last_received_at) OVER () - INTERVAL 2 HOUR AS silent
FROM readings LEFT JOIN latest USING (meter_id)
GROUP BY meter_id, latest_ts, latest_voltage
