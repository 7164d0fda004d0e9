WITH minutes AS (
    SELECT meter_id, reading_day, date_trunc('minute', reading_ts) AS minute, avg(global_active_power) AS power,
           avg(sub_metering_1) AS c1, avg(sub_metering_2) AS c2, avg(sub_metering_3) AS c3
    FROM readings
    WHERE COLUMNS('^(reading_ts|global_active_power|sub_)') IS NOT NULL
    GROUP BY ALL
)
SELECT meter_id, reading_day, count(*) AS logged_minutes, sum(power * 1000 / 60) AS total_wh,
       sum(c1) AS circuit_1_wh, sum(c2) AS circuit_2_wh, sum(c3) AS circuit_3_wh,
       sum(power * 1000 / 60 - c1 - c2 - c3) AS other_wh
FROM minutes
GROUP BY ALL
