SELECT reading_month, coalesce(n, 0) AS train_rows, count(*) AS test_rows,
       sqrt(avg(error ** 2) FILTER (n >= 100)) AS rmse,
       avg(abs(error)) FILTER (n >= 100) AS mae,
       sqrt(avg((mean_voltage - voltage) ** 2) FILTER (n >= 100)) AS baseline_rmse
FROM (SELECT *, intercept + coef_active * x0 + coef_reactive * x1 + coef_intensity * x2 - voltage AS error
      FROM (SELECT *, date_trunc('month', reading_day)::DATE AS reading_month FROM complete)
      LEFT JOIN linear_fits USING (reading_month)
      WHERE reading_month IS NOT NULL)
GROUP BY ALL
