SELECT model_id, model_kind, count(*) AS reading_count, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(voltage) < max(voltage) THEN 1 - avg(error ** 2) / var_pop(voltage) END AS r2,
       (row_number() OVER (ORDER BY rmse, model_id DESC))::INT AS rmse_rank
FROM all_predictions
GROUP BY model_id, model_kind
