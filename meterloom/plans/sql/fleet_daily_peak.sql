WITH quarters AS (
    SELECT meter_id, reading_day, time_bucket(INTERVAL 15 MINUTE, reading_ts) AS peak_start,
           avg(global_active_power) AS load
    FROM readings
    WHERE reading_ts IS NOT NULL AND global_active_power IS NOT NULL
    GROUP BY ALL
), joint AS (
    SELECT reading_day, peak_start, sum(load) AS peak_power, count(*) AS meter_count FROM quarters GROUP BY ALL
), own AS (
    SELECT reading_day, sum(own_peak) AS own_peaks
    FROM (SELECT reading_day, meter_id, max(load) AS own_peak FROM quarters GROUP BY ALL)
    GROUP BY ALL
)
SELECT joint.*, CASE WHEN own_peaks > 0 THEN peak_power / own_peaks END AS coincidence
FROM joint JOIN own USING (reading_day)
QUALIFY row_number() OVER (PARTITION BY reading_day ORDER BY peak_power DESC, peak_start) = 1
