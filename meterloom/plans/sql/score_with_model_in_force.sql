WITH in_force AS (
    SELECT reading_id, wanted.model_kind, voltage, max((saved_at, model_id))[2] AS model_id
    FROM (SELECT *, unnest(['lr', 'rf', 'gbt']) AS model_kind FROM complete) AS wanted
    LEFT JOIN saved_models AS saved ON saved.model_kind = wanted.model_kind AND saved_at <= received_at
    GROUP BY ALL
)
SELECT reading_id, in_force.model_kind, model_id, in_force.voltage AS actual_voltage,
       prediction AS predicted_voltage
FROM in_force LEFT JOIN all_predictions USING (reading_id, model_id)
