WITH binned AS (
    SELECT reading_id, date_trunc('month', reading_day)::DATE AS reading_month, name,
           count(*) FILTER (cut < value) AS bin
    FROM complete UNPIVOT (value FOR name IN (
        x0 AS global_active_power, x1 AS global_reactive_power, x2 AS global_intensity, voltage))
    JOIN deciles USING (name)
    WHERE only_dated AND reading_day IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT reading_month, name, count(*) AS size, count(*) FILTER (bin = each_bin) AS held,
           (held + 1) / (size + 10) AS m, (sum(held) OVER history + 1) / (sum(size) OVER history + 10) AS a
    FROM (SELECT *, unnest(range(10)) AS each_bin FROM binned)
    GROUP BY reading_month, name, each_bin
    WINDOW history AS (PARTITION BY name, each_bin)
)
SELECT reading_month, name AS measure_name, size AS reading_count, sum((m - a) * ln(m / a)) AS drift_index
FROM shares
GROUP BY ALL
