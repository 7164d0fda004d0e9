SELECT reading_id, reading_date, reading_time, COLUMNS('^(global_|voltage|sub_)'), count(*) OVER () AS total_rows
FROM readings
ORDER BY reading_id
LIMIT 20
