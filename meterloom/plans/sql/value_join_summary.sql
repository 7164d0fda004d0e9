SELECT actual_voltage, count(*) AS reading_count,
       (count(*)::HUGEINT * count(*) * count(*))::DECIMAL(38, 0) AS joined_rows,
       avg(predicted_voltage_lr) AS avg_predicted_lr,
       avg(predicted_voltage_rf) AS avg_predicted_rf,
       avg(predicted_voltage_gbt) AS avg_predicted_gbt
FROM side_by_side
GROUP BY ALL
