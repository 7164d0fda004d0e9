SELECT meter_id, count(*) AS reading_count,
       count(*) FILTER (received_at < due_at) AS in_time,
       count(*) FILTER (received_at < due_at + INTERVAL 1 DAY) - in_time AS late_by_hours,
       count(*) FILTER (received_at < due_at + INTERVAL 7 DAY) - in_time - late_by_hours AS late_by_days,
       count(*) FILTER (received_at >= due_at + INTERVAL 7 DAY) AS late_by_weeks
FROM (SELECT *, time_bucket(INTERVAL 2 HOUR, reading_ts) + INTERVAL 2 HOUR AS due_at FROM readings)
WHERE reading_ts IS NOT NULL
GROUP BY meter_id
