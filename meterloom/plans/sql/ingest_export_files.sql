WITH judged AS (
    SELECT line.* REPLACE (announced.meter_id AS meter_id),
           CASE WHEN announced.meter_id IS NULL THEN 'unannounced_file'
                WHEN field_count <> 9 THEN 'field_count'
                WHEN reading_day IS NULL THEN 'bad_date'
                WHEN clock IS NULL THEN 'bad_time' END AS reject_reason
    FROM typed AS line
    LEFT JOIN (SELECT DISTINCT file_id, meter_id FROM export_files) AS announced USING (file_id)
    WHERE feed = 'export'
)
SELECT file_id, line_no, meter_id, reject_reason,
       CASE WHEN reject_reason IS NULL THEN COLUMNS('^(reading_ts|global_|voltage|sub_)') END
FROM judged
