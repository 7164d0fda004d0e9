SELECT n AS train_rows, count(*) AS test_rows, intercept, coef_active, coef_reactive, coef_intensity,
       sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(voltage) < max(voltage) THEN 1 - avg(error ** 2) / var_pop(voltage) END AS r2
FROM (SELECT *, intercept + coef_active * x0 + coef_reactive * x1 + coef_intensity * x2 - voltage AS error
      FROM complete JOIN linear_fits ON held_out AND scope = 'train')
GROUP BY ALL
