SELECT actual_voltage, a.predicted_voltage_lr, b.predicted_voltage_rf, c.predicted_voltage_gbt
FROM scored_sample AS a
JOIN scored_sample AS b USING (actual_voltage)
JOIN scored_sample AS c USING (actual_voltage)
