WITH texts AS (
    SELECT reading_id, measure_name, trim(text, ' ') AS text
    FROM meter_readings UNPIVOT INCLUDE NULLS (text FOR measure_name IN (COLUMNS('^(global_|voltage|sub_)')))
)
SELECT meter_id, measure_name,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '') AS blank_count,
       count(*) FILTER (text = '?') AS marker_count,
       count(value) AS number_count,
       count(*) FILTER (value IS NULL AND text NOT IN ('', '?')) AS other_count,
       min(value) AS min_value, max(value) AS max_value
FROM measure_values JOIN texts USING (reading_id, measure_name)
GROUP BY ALL
