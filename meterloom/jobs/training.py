"""Training job: fit and save three voltage models and report their test-set error metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterloom.models import spark_ml
from meterloom.models.fitting import STANDARD_SETTINGS, fit_models, fit_spark_ml_models
from meterloom.models.linear import (
    MODEL_COLUMNS,
    TERMS_SCHEMA,
    fit_least_squares,
    terms,
)
from meterloom.models.model import MODEL_KINDS, MODEL_LABELS, VoltageModel
from meterloom.models.scoring import (
    ErrorMetrics,
    evaluate,
    prediction_name,
    predict_wide,
)
from meterloom.models.store import ModelStore
from meterloom.operators.moments import Moments, compute_moments_by_key, compute_moments
from meterloom.operators.sampling import split_train_test
from meterloom.schema import VOLTAGE
from meterloom.session import cached, create_small_dataframe
from meterloom.sources.exports import read_exports
from meterloom.sources.publishing import replace_metric_report
from meterloom.sources.tables import open_source

log = logging.getLogger(__name__)

METRICS_SCHEMA = "model string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double"


def model_store(spark: SparkSession, output_dir: str) -> ModelStore:
    """Return the store for a job's fitted models."""
    return ModelStore(spark, f"{output_dir}/models")


def metric_report_path(output_dir: str) -> str:
    """Return the path of the text report that lists each model's error metrics."""
    return f"{output_dir}/model_results.txt"


def fit_and_save(
    training: DataFrame,
    store: ModelStore,
    kinds: Sequence[str] = MODEL_KINDS,
    moments: Moments | None = None,
) -> dict[str, VoltageModel]:
    """Fit models on complete readings and save them only after every fit succeeds. Returns the reloaded models."""
    models = fit_models(training, kinds, moments)
    if not models:
        log.error(
            "There are no complete readings to train on; %s stays as it is.", store.path
        )
    return store.save(models, STANDARD_SETTINGS)


def fit_and_save_spark_ml(
    training: DataFrame, model_dir: str
) -> dict[str, spark_ml.SparkModel]:
    """Like ``fit_and_save``, but save the three models in Spark ML's native format, one directory each."""
    spark = training.sparkSession
    models = fit_spark_ml_models(training)
    if not models:
        log.error(
            "There are no complete readings to train on; %s stays as it is.", model_dir
        )
        return {}
    spark_ml.save(spark, models, model_dir)
    return spark_ml.load(spark, model_dir)


def train(
    readings: DataFrame, key: str, output_dir: str, *, as_spark_ml: bool = False
) -> DataFrame:
    """Split ``readings`` by ``key``, fit three models and overwrite the metric report. Returns one row per model.

    Models are saved under ``output_dir``, in the model store or, with ``as_spark_ml``, in Spark ML format.
    """
    spark = readings.sparkSession
    is_test = col("held_out")
    with cached(split_train_test(readings, key=key)) as split_df:
        moments = compute_moments_by_key(split_df, "held_out", MODEL_COLUMNS)
        row_counts = [
            moments[held_out].count if held_out in moments else 0
            for held_out in (False, True)
        ]
        if as_spark_ml:
            spark_models = fit_and_save_spark_ml(split_df.filter(~is_test), output_dir)
            models = {
                kind: spark_ml.to_voltage_model(model)
                for kind, model in spark_models.items()
            }
        else:
            models = fit_and_save(
                split_df.filter(~is_test),
                model_store(spark, output_dir),
                moments=moments.get(False),
            )
        metrics_by_kind = evaluate(split_df.filter(is_test), models)
    metrics_by_label = {
        label: metrics_by_kind.get(kind, ErrorMetrics())
        for kind, label in MODEL_LABELS.items()
    }
    metrics = [(label, m.rmse, m.mae, m.r2) for label, m in metrics_by_label.items()]
    if metrics_by_kind:
        replace_metric_report(spark, metric_report_path(output_dir), metrics)
    return create_small_dataframe(
        spark,
        [(label, *row_counts, *values) for label, *values in metrics],
        METRICS_SCHEMA,
    )


def train_linear(readings: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and save only the linear model. Returns one row with its fitted terms and test-set metrics."""
    split_df = split_train_test(readings)
    is_test = col("held_out")
    moments = compute_moments(split_df.filter(~is_test), MODEL_COLUMNS)
    models = store.save(
        {"lr": fit_least_squares(moments)} if moments.count else {}, STANDARD_SETTINGS
    )
    test_df = split_df.filter(is_test)
    metrics = (
        evaluate(test_df, models)["lr"] if models else ErrorMetrics(test_df.count())
    )
    row = (
        moments.count,
        metrics.reading_count,
        *terms(models.get("lr")),
        metrics.rmse,
        metrics.mae,
        metrics.r2,
    )
    schema = f"train_rows bigint, test_rows bigint, {TERMS_SCHEMA}, rmse double, mae double, r2 double"
    return create_small_dataframe(readings.sparkSession, [row], schema)


def train_and_predict(readings: DataFrame, kind: str, store: ModelStore) -> DataFrame:
    """Fit and save one kind of model, then score the test set with the reloaded model."""
    split_df = split_train_test(readings, "reading_id")
    is_test = col("held_out")
    with cached(split_df.filter(~is_test).select(*MODEL_COLUMNS)) as train_df:
        models = fit_and_save(train_df, store, [kind])
    if not models:
        return _with_null_predictions(split_df.filter(is_test), ["predicted_voltage"])
    scored_df = predict_wide(split_df.filter(is_test), models, "reading_id")
    return scored_df.withColumnRenamed(prediction_name(kind), "predicted_voltage")


def train_and_predict_with_spark_ml(readings: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save all three kinds as Spark ML models, then reload them and score the test set with Spark ML."""
    split_df = split_train_test(readings, "reading_id")
    is_test = col("held_out")
    with cached(split_df.filter(~is_test).select(*MODEL_COLUMNS)) as train_df:
        models = fit_and_save_spark_ml(train_df, model_dir)
    if not models:
        return _with_null_predictions(
            split_df.filter(is_test), [prediction_name(kind) for kind in MODEL_KINDS]
        )
    return spark_ml.transform_side_by_side(
        split_df.filter(is_test), models, "reading_id"
    )


def _with_null_predictions(
    test_df: DataFrame, prediction_columns: Sequence[str]
) -> DataFrame:
    null_columns = (lit(None).cast("double").alias(name) for name in prediction_columns)
    return test_df.select(
        "reading_id", col(VOLTAGE).alias("actual_voltage"), *null_columns
    )


def retrain_and_promote(readings: DataFrame, store: ModelStore) -> DataFrame:
    """Retrain all three model kinds and save those with a lower test RMSE than their latest stored version."""
    latest_versions = store.newest_versions()
    is_test = col("held_out")
    with cached(split_train_test(readings)) as split_df:
        new_models = fit_models(split_df.filter(~is_test))
        candidates = {
            ("saved", kind): version.model for kind, version in latest_versions.items()
        }
        candidates |= {("new", kind): model for kind, model in new_models.items()}
        metrics = evaluate(split_df.filter(is_test), candidates)
    rows, promoted = [], {}
    for kind, version in latest_versions.items():
        old = metrics["saved", kind]
        new = metrics.get(("new", kind), ErrorMetrics())
        if new.reading_count and new.rmse < old.rmse:
            promoted[kind] = new_models[kind]
        rows.append(
            (
                kind,
                version.model_id,
                old.reading_count,
                old.rmse,
                new.rmse,
                kind in promoted,
            )
        )
    store.save(promoted, STANDARD_SETTINGS)
    schema = (
        "model_kind string, saved_model_id bigint, test_rows bigint, "
        "saved_rmse double, new_rmse double, promoted boolean"
    )
    return create_small_dataframe(readings.sparkSession, rows, schema)


def run(
    spark: SparkSession, source: str, output_dir: str, *, as_spark_ml: bool = False
) -> DataFrame:
    """Train on the text exports at ``source``. The split is keyed on line text, so duplicates land in the same set.

    A missing or empty source is logged as an error; nothing is written and no rows are returned.
    """
    lines = open_source(spark, source, read_exports)
    if lines is None:
        return create_small_dataframe(spark, [], METRICS_SCHEMA)
    return train(lines, "line_text", output_dir, as_spark_ml=as_spark_ml)
