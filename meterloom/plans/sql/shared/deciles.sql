-- The k-th smallest value of each feature and the voltage, over all complete readings and over the dated ones.
WITH ranked AS (
    SELECT only_dated, name, value,
           row_number() OVER (PARTITION BY only_dated, name ORDER BY value) AS place,
           count(*) OVER (PARTITION BY only_dated, name) AS n
    FROM (SELECT *, unnest([false, true]) AS only_dated FROM complete)
        UNPIVOT (value FOR name IN (
            x0 AS global_active_power, x1 AS global_reactive_power, x2 AS global_intensity, voltage))
    WHERE reading_day IS NOT NULL OR NOT only_dated
)
SELECT only_dated, name, decile::INT AS decile, value AS cut
FROM ranked JOIN range(1, 10) AS steps(decile) ON place = (decile * n + 9) // 10
