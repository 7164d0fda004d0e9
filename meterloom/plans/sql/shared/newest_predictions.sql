SELECT * FROM all_predictions SEMI JOIN newest_models USING (model_id)
