-- The lines of export files that should hold a reading, split into the nine source fields.
SELECT file_id, line_no, line_text, len(fields) AS field_count,
       nullif(fields[1], '') AS reading_date,
       nullif(fields[2], '') AS reading_time,
       nullif(fields[3], '') AS global_active_power,
       nullif(fields[4], '') AS global_reactive_power,
       nullif(fields[5], '') AS voltage,
       nullif(fields[6], '') AS global_intensity,
       nullif(fields[7], '') AS sub_metering_1,
       nullif(fields[8], '') AS sub_metering_2,
       nullif(fields[9], '') AS sub_metering_3
FROM (SELECT *, string_split(line_text, ';') AS fields FROM export_lines)
WHERE line_no > 1 AND trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'Date;')
