SELECT * EXCLUDE (trees) FROM saved_models QUALIFY model_id = max(model_id) OVER (PARTITION BY model_kind)
