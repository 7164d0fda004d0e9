SELECT reading_id, meter_id, received_at, held_out, voltage AS actual_voltage,
       max(prediction) FILTER (model_kind = 'lr') AS predicted_voltage_lr,
       max(prediction) FILTER (model_kind = 'rf') AS predicted_voltage_rf,
       max(prediction) FILTER (model_kind = 'gbt') AS predicted_voltage_gbt
FROM newest_predictions
GROUP BY ALL
