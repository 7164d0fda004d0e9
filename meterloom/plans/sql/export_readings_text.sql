WITH spelled AS (
    SELECT reading_id, measure_name, if(value IS NULL, NULL, trim(text, ' ')) AS text
    FROM meter_readings UNPIVOT INCLUDE NULLS (text FOR measure_name IN (COLUMNS('^(global_|voltage|sub_)')))
    JOIN measure_values USING (reading_id, measure_name)
)
SELECT reading_id,
       concat_ws(';', day(reading_day) || '/' || month(reading_day) || '/' || reading_date[-4:], reading_time,
                 coalesce(field['global_active_power'], '?'), coalesce(field['global_reactive_power'], '?'),
                 coalesce(field['voltage'], '?'), coalesce(field['global_intensity'], '?'),
                 coalesce(field['sub_metering_1'], '?'), coalesce(field['sub_metering_2'], '?'),
                 coalesce(field['sub_metering_3'], '')) AS line_text
FROM readings
JOIN (SELECT reading_id, map(list(measure_name), list(text)) AS field FROM spelled GROUP BY ALL) USING (reading_id)
WHERE reading_ts IS NOT NULL
