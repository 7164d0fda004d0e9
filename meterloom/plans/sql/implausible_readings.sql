SELECT reading_id, meter_id, fault
FROM (UNPIVOT (
    SELECT reading_id, meter_id,
           global_active_power < 0 AS negative_power,
           abs(global_active_power) > voltage * global_intensity / 1000 * 1.1 + 0.05 AS power_above_apparent,
           sub_metering_1 + sub_metering_2 + sub_metering_3
               > abs(global_active_power) * (1000 / 60) * 1.1 + 3 AS circuits_above_total,
           date_sub('second', reading_ts, received_at) < 0 AS clock_ahead,
           date_sub('second', reading_ts, received_at) > 366 * 86400 AS clock_reset
    FROM readings
) ON COLUMNS(* EXCLUDE (reading_id, meter_id)) INTO NAME fault VALUE fails)
WHERE fails
