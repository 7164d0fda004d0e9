SELECT meter_id,
       (row_number() OVER (PARTITION BY meter_id ORDER BY min(abs(error)) DESC, reading_id))::INT AS error_rank,
       reading_id, voltage AS actual_voltage, min(abs(error)) AS least_error
FROM newest_predictions
GROUP BY meter_id, reading_id, voltage
QUALIFY error_rank <= 10
