-- Least squares of voltage on the features by Cramer's rule: on the training side of the fleet and of each
-- meter, on all readings of each meter, and per month on all earlier months.
WITH fit_rows AS (
    SELECT 'train' AS scope, x0, x1, x2, voltage AS y FROM complete WHERE NOT held_out
    UNION ALL BY NAME
    SELECT 'own' AS scope, meter_id, x0, x1, x2, voltage AS y FROM complete WHERE NOT held_out
    UNION ALL BY NAME
    SELECT 'meter' AS scope, meter_id, x0, x1, x2, voltage AS y FROM complete
    UNION ALL BY NAME
    SELECT 'month' AS scope, reading_month, x0, x1, x2, voltage AS y
    FROM complete
    JOIN (SELECT DISTINCT date_trunc('month', reading_day)::DATE AS reading_month FROM complete)
      ON reading_day < reading_month
), moments AS (
    SELECT scope, meter_id, reading_month, count(*) AS n,
           avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS mean_voltage,
           var_pop(x0) AS a, covar_pop(x0, x1) AS b, covar_pop(x0, x2) AS c,
           var_pop(x1) AS d, covar_pop(x1, x2) AS e, var_pop(x2) AS f,
           covar_pop(x0, y) AS p, covar_pop(x1, y) AS q, covar_pop(x2, y) AS r
    FROM fit_rows
    GROUP BY ALL
)
SELECT scope, meter_id, reading_month, n, mean_voltage,
       a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS determinant,
       CASE WHEN determinant > 1e-11 * a * d * f THEN determinant END AS divisor,
       (p * (d * f - e * e) - b * (q * f - e * r) + c * (q * e - d * r)) / divisor AS coef_active,
       (a * (q * f - e * r) - p * (b * f - e * c) + c * (b * r - q * c)) / divisor AS coef_reactive,
       (a * (d * r - q * e) - b * (b * r - q * c) + p * (b * e - d * c)) / divisor AS coef_intensity,
       mean_voltage - coef_active * m0 - coef_reactive * m1 - coef_intensity * m2 AS intercept
FROM moments
