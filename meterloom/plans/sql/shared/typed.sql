-- All three feeds with their day, hour, moment and measures typed; null where the text does not parse.
SELECT feed, reading_id, meter_id, received_at, correction_id, change_kind, issued_at,
       file_id, line_no, line_text, field_count, reading_date, reading_time,
       CASE WHEN regexp_full_match(reading_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND NOT ends_with(reading_date, '/0000')
            THEN try_strptime(reading_date, '%d/%m/%Y')::DATE END AS reading_day,
       CASE WHEN regexp_full_match(reading_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_cast(reading_time AS TIME) END AS clock,
       hour(clock)::INT AS hour_of_day,
       reading_day + clock AS reading_ts,
       CASE WHEN regexp_full_match(COLUMNS('^(global_|voltage|sub_)'),
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(COLUMNS('^(global_|voltage|sub_)') AS DOUBLE))
            THEN try_cast(COLUMNS('^(global_|voltage|sub_)') AS DOUBLE) END
FROM (SELECT 'online' AS feed, * FROM meter_readings
      UNION ALL BY NAME SELECT 'correction' AS feed, * FROM reading_corrections
      UNION ALL BY NAME SELECT 'export' AS feed, * FROM data_lines)
