-- A row per reading and measure, also where the measure is missing.
SELECT reading_id, meter_id, measure_name, value
FROM readings UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS('^(global_|voltage|sub_)')))
