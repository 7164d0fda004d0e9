SELECT DISTINCT run_at,
       count(*) OVER (PARTITION BY run_at) AS new_readings,
       count(*) OVER seen AS total_readings,
       avg(sub_metering_1) OVER seen AS avg_sub_metering_1,
       avg(sub_metering_2) OVER seen AS avg_sub_metering_2,
       avg(sub_metering_3) OVER seen AS avg_sub_metering_3
FROM (SELECT *, time_bucket(INTERVAL 2 HOUR, received_at) + INTERVAL 2 HOUR AS run_at FROM readings)
WINDOW seen AS (ORDER BY run_at)
