SELECT *, count(*) OVER (PARTITION BY meter_id, reading_ts) AS delivery_count
FROM readings
WHERE reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_at DESC, reading_id DESC) = 1
