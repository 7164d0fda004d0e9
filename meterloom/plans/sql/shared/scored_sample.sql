-- About 500 complete export lines with the newest models' predictions.
WITH sampled AS (
    SELECT file_id, line_no, voltage, global_active_power AS x0, global_reactive_power AS x1, global_intensity AS x2
    FROM typed
    WHERE feed = 'export' AND voltage IS NOT NULL AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
    QUALIFY ('0x' || md5('42-' || line_text)[:8])::BIGINT / 2 ** 32 < 500 / count(*) OVER ()
), tree_sums AS (
    SELECT model_id, file_id, line_no, sum(amount ORDER BY tree_no) AS tree_sum
    FROM sampled
    JOIN leaves ON x0 > low0 AND x0 <= high0 AND x1 > low1 AND x1 <= high1 AND x2 > low2 AND x2 <= high2
    GROUP BY ALL
), predicted AS (
    SELECT file_id, line_no, voltage, model_kind,
           intercept + coalesce(tree_sum, coefficients[1] * x0 + coefficients[2] * x1 + coefficients[3] * x2, 0)
               AS prediction
    FROM sampled JOIN newest_models ON true LEFT JOIN tree_sums USING (model_id, file_id, line_no)
)
SELECT voltage AS actual_voltage,
       max(prediction) FILTER (model_kind = 'lr') AS predicted_voltage_lr,
       max(prediction) FILTER (model_kind = 'rf') AS predicted_voltage_rf,
       max(prediction) FILTER (model_kind = 'gbt') AS predicted_voltage_gbt
FROM predicted
GROUP BY file_id, line_no, voltage
