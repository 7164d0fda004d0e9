-- Every saved model's prediction for every complete reading.
WITH tree_sums AS (
    SELECT model_id, x0, x1, x2, sum(amount ORDER BY tree_no) AS tree_sum
    FROM (SELECT DISTINCT x0, x1, x2 FROM complete)
    JOIN leaves ON x0 > low0 AND x0 <= high0 AND x1 > low1 AND x1 <= high1 AND x2 > low2 AND x2 <= high2
    GROUP BY ALL
)
SELECT complete.*, model_id, model_kind,
       intercept + coalesce(tree_sum, coefficients[1] * x0 + coefficients[2] * x1 + coefficients[3] * x2, 0)
           AS prediction,
       prediction - voltage AS error
FROM complete JOIN saved_models ON true LEFT JOIN tree_sums USING (model_id, x0, x1, x2)
