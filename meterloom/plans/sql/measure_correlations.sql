WITH names AS (
    SELECT unnest(['global_active_power', 'global_reactive_power', 'voltage', 'global_intensity',
                   'sub_metering_1', 'sub_metering_2', 'sub_metering_3']) AS name
), pairs AS (
    SELECT a.measure_name AS measure_a, b.measure_name AS measure_b, a.value AS x, b.value AS y
    FROM measure_values AS a JOIN measure_values AS b USING (reading_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT measure_a, measure_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.name AS measure_a, b.name AS measure_b FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN pairs USING (measure_a, measure_b)
GROUP BY ALL
