"""Batch scoring and evaluation of the saved voltage models on the delivered readings."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.models import diagnostics, features, scoring, validation
from meterloom.models.store import saved_models
from meterloom.operators.cleaning import complete_readings
from meterloom.session import resolve_output_dir
from meterloom.sources.publishing import replace_metric_report
from meterloom.sources.tables import meter_readings, replace_table


def score_all_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three latest models' predictions for every complete reading."""
    models = saved_models(spark, data_dir).newest()
    id_cols = ("reading_id", "meter_id")
    scored = scoring.predict_wide(
        complete_readings(meter_readings(spark, data_dir), *id_cols), models, *id_cols
    )
    return replace_table(scored, resolve_output_dir(spark, output_dir), "predictions")


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time predictions using the latest model versions as of each reading's arrival."""
    complete = complete_readings(
        meter_readings(spark, data_dir), "reading_id", "received_at"
    )
    return scoring.score_as_of_arrival(
        complete, saved_models(spark, data_dir).all_versions()
    )


def value_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a join of the prediction sets on measured voltage: row count and mean predictions per voltage."""
    complete = complete_readings(meter_readings(spark, data_dir))
    return scoring.voltage_match_summary(
        scoring.predict_wide(complete, saved_models(spark, data_dir).newest())
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all saved model versions by error on the same readings, and publish the ranking as a text report."""
    ranking = diagnostics.rank_versions(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).all_versions()
    )
    report_path = f"{resolve_output_dir(spark, output_dir)}/saved_model_results.txt"
    replace_metric_report(
        spark, report_path, ranking.select("model_id", "rmse", "mae", "r2").collect()
    )
    return ranking


def error_by_load_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias and error by load band."""
    return diagnostics.errors_by_load_band(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's ten worst-predicted readings across all models, which may indicate supply or meter faults."""
    return diagnostics.worst_predictions(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GBT model's error after each boosting iteration, to help tune the number of trees."""
    gbt_model = saved_models(spark, data_dir).newest(["gbt"])["gbt"]
    return diagnostics.error_curve(meter_readings(spark, data_dir), gbt_model)


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 90% conformal error margin and its coverage on held-out readings."""
    return diagnostics.conformal_error_margins(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )


def bootstrap_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's RMSE, to assess whether the models differ significantly."""
    return diagnostics.bootstrap_rmse(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's partial dependence on each feature, by decile."""
    return features.partial_dependence(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance to each model by permuting its values across readings."""
    return features.permutation_importance(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature and voltage drift relative to the full history."""
    return features.drift_by_month(meter_readings(spark, data_dir))


def blend_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal linear blend of the three models' predictions, and compare it with the best single model."""
    return validation.blend(
        meter_readings(spark, data_dir), saved_models(spark, data_dir).newest()
    )
