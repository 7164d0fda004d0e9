WITH arrived AS (
    SELECT file_id, true AS has_lines,
           regexp_replace(max(line_text) FILTER (line_no = 1), '^\x{FEFF}', '') AS header
    FROM export_lines
    GROUP BY file_id
), counted AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (field_count <> 9) AS malformed FROM data_lines GROUP BY ALL
)
SELECT file_id, meter_id,
       CASE WHEN meter_id IS NULL THEN 'unannounced'
            WHEN has_lines IS NULL THEN 'missing'
            WHEN header IS DISTINCT FROM 'Date;Time;Global_active_power;Global_reactive_power;Voltage;'
                 || 'Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3' THEN 'bad_header'
            WHEN lines IS NULL THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(lines, 0) AS data_lines, coalesce(malformed, 0) AS malformed_lines
FROM (SELECT DISTINCT file_id, meter_id FROM export_files)
FULL JOIN arrived USING (file_id)
LEFT JOIN counted USING (file_id)
