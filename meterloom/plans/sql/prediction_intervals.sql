WITH margins AS (
    SELECT model_kind, count(*) AS calibration_rows,
           list_sort(list(abs(error)))[(9 * count(*) + 9) // 10] AS half_width
    FROM newest_predictions
    WHERE NOT held_out
    GROUP BY ALL
)
SELECT model_kind, calibration_rows, count(*) AS test_rows, half_width,
       avg((abs(error) <= half_width)::INT) AS coverage
FROM newest_predictions JOIN margins USING (model_kind)
WHERE held_out
GROUP BY ALL
