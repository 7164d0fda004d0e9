WITH stages AS (
    SELECT x0, x1, x2, tree_no, intercept + sum(amount) OVER (PARTITION BY x0, x1, x2 ORDER BY tree_no) AS prediction
    FROM (SELECT DISTINCT x0, x1, x2 FROM complete)
    JOIN (SELECT * FROM leaves JOIN newest_models USING (model_id) WHERE model_kind = 'gbt')
      ON x0 > low0 AND x0 <= high0 AND x1 > low1 AND x1 <= high1 AND x2 > low2 AND x2 <= high2
)
SELECT tree_no::INT AS tree_count, count(*) AS reading_count,
       sqrt(avg((prediction - voltage) ** 2)) AS rmse, avg(abs(prediction - voltage)) AS mae
FROM complete JOIN stages USING (x0, x1, x2)
GROUP BY ALL
