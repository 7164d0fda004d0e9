SELECT measure_name, count(*) AS row_count, count(*) - count(value) AS filled_count,
       avg(value) AS mean_skipping, avg(coalesce(value, 0)) AS mean_filled
FROM measure_values
GROUP BY ALL
