WITH errors AS (
    SELECT complete.meter_id, scope,
           sqrt(avg((intercept + coef_active * x0 + coef_reactive * x1 + coef_intensity * x2 - voltage) ** 2)) AS rmse
    FROM complete
    JOIN linear_fits ON scope = 'train' OR (scope = 'own' AND linear_fits.meter_id = complete.meter_id AND n >= 100)
    WHERE held_out
    GROUP BY ALL
), sizes AS (
    SELECT meter_id, count(*) FILTER (NOT held_out) AS train_rows, count(*) FILTER (held_out) AS test_rows
    FROM complete
    GROUP BY meter_id
)
SELECT sizes.*, max(rmse) FILTER (scope = 'train') AS fleet_rmse, max(rmse) FILTER (scope = 'own') AS own_rmse
FROM sizes LEFT JOIN errors USING (meter_id)
GROUP BY ALL
