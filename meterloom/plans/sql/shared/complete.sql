-- The readings that have all three features and a voltage, with their digest and side of the split.
SELECT reading_id, meter_id, received_at, reading_day, voltage,
       global_active_power AS x0, global_reactive_power AS x1, global_intensity AS x2,
       md5('42-' || reading_id) AS digest,
       ('0x' || digest[:8])::BIGINT % 100 >= 80 AS held_out
FROM readings
WHERE voltage IS NOT NULL AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
