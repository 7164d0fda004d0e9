"""Refresh job, run every two hours: analytics, then training, then scoring with the newly trained models.

A scheduler calls ``run`` or ``run_on_files``. Each completed stage writes a marker file under the cycle's name, so
rerunning the same cycle resumes from the first incomplete stage. The default cycle name combines the scheduled UTC
hour with a fingerprint of the source, so a run after new files arrive starts a new cycle.
"""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from meterloom.functions.clock import REFRESH_INTERVAL_HOURS
from meterloom.jobs import analytics, prediction, training
from meterloom.models import spark_ml
from meterloom.models.model import MODEL_LABELS
from meterloom.models.scoring import prediction_name
from meterloom.operators.reports import CIRCUIT_REPORT, POWER_REPORT, VOLTAGE_REPORT
from meterloom.schema import CIRCUITS
from meterloom.session import create_small_dataframe
from meterloom.sources.deliveries import fingerprint
from meterloom.sources.exports import read_export_snapshot
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.publishing import read_csv, read_metric_report, replace_csv_file
from meterloom.sources.tables import open_source, read_readings, replace_table

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300
SUMMARY_SCHEMA = "output_name string, row_count bigint, headline double"
FIGURES_SCHEMA = "output_name string, item string, figure double, figure_rf double, figure_gbt double"

_METRICS = "model_results"
_PREDICTIONS = "voltage_predictions"
_SCORED_LINES = "scored_lines"


def cycle_name(timestamp: datetime) -> str:
    """Return the cycle name for ``timestamp``, rounded down to an even hour, e.g. ``2024-03-05T14``."""
    return f"{timestamp:%Y-%m-%d}T{timestamp.hour - timestamp.hour % REFRESH_INTERVAL_HOURS:02}"


def run(
    spark: SparkSession,
    source: str,
    output_dir: str,
    cycle: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the incomplete stages of ``cycle`` on a readings table, saving the models to a model store.

    Returns a summary of the published outputs. A missing or empty source is logged as an error; nothing is
    written and no rows are returned.
    """
    if not _run_stages(spark, source, output_dir, cycle, retry_delay, from_files=False):
        return create_small_dataframe(spark, [], SUMMARY_SCHEMA)
    return read_published_summary(spark, output_dir)


def run_on_files(
    spark: SparkSession,
    source: str,
    output_dir: str,
    cycle: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Like ``run``, but read a semicolon-delimited file or a directory of them and save models in Spark ML format.

    Returns all published values.
    """
    if not _run_stages(spark, source, output_dir, cycle, retry_delay, from_files=True):
        return create_small_dataframe(spark, [], FIGURES_SCHEMA)
    return read_published_figures(spark, output_dir)


def _run_stages(
    spark: SparkSession,
    source: str,
    output_dir: str,
    cycle: str | None,
    retry_delay: float,
    *,
    from_files: bool,
) -> bool:
    fs = HadoopFileSystem(spark)
    if cycle is None and fs.exists(source):
        # Fingerprint before reading, so a file that lands in between triggers another cycle and is not missed.
        cycle = f"{cycle_name(datetime.now(UTC))}-{fingerprint(spark, source)}"
    readings = open_source(
        spark, source, read_export_snapshot if from_files else read_readings
    )
    if readings is None:
        return False
    key = "line_text" if from_files else "reading_id"
    models_path = (
        output_dir if from_files else training.model_store(spark, output_dir).path
    )

    def run_scoring() -> None:
        if not (
            spark_ml.saved_kinds(spark, models_path)
            if from_files
            else fs.exists(models_path)
        ):
            log.error(
                "No cycle has had readings to train on yet, so nothing is scored."
            )
        elif from_files:
            scored_df = prediction.scored_sample(
                readings, key, prediction.load_models(spark, models_path), key
            )
            replace_table(scored_df, output_dir, _SCORED_LINES)
            replace_csv_file(
                scored_df.drop(key), prediction.predictions_path(output_dir)
            )
        else:
            prediction.score_sample(
                readings, key, prediction.load_models(spark, models_path), output_dir
            )

    stages = {
        "analytics": lambda: analytics.analyse(readings, output_dir),
        "training": lambda: training.train(
            readings, key, output_dir, as_spark_ml=from_files
        ),
        "scoring": run_scoring,
    }
    for name, stage in stages.items():
        marker_path = f"{output_dir}/cycles/{cycle}/{name}.done"
        if fs.exists(marker_path):
            log.info("Stage %s of cycle %s has finished before.", name, cycle)
            continue
        _run_with_retry(name, stage, retry_delay)
        fs.write_text(marker_path, datetime.now(UTC).isoformat())
    return True


def _run_with_retry(name: str, stage: Callable[[], object], delay: float) -> None:
    try:
        stage()
    except Exception:
        log.exception(
            "Stage %s failed and is tried once more in %s seconds.", name, delay
        )
        time.sleep(delay)
        stage()


def read_published_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and one sanity-check metric for each published file."""
    metrics = {
        POWER_REPORT: F.max("avg_power"),
        VOLTAGE_REPORT: F.max("avg_voltage"),
        CIRCUIT_REPORT: F.max(f"avg_{CIRCUITS[0]}"),
        _METRICS: F.max(when(col("model") == MODEL_LABELS["lr"], col("rmse"))),
        _PREDICTIONS: avg(prediction_name("lr")),
    }
    summaries = (
        df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            metrics[name].alias("headline"),
        )
        for name, df in _read_published_outputs(spark, output_dir).items()
    )
    return reduce(DataFrame.unionByName, summaries)


def read_published_figures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all values a file-based cycle published. Metrics and predictions have a column per model, linear first."""
    published = _read_published_outputs(spark, output_dir)
    circuits = posexplode(array(*(f"avg_{circuit}" for circuit in CIRCUITS))).alias(
        "place", "figure"
    )
    metrics = published.get(_METRICS) or create_small_dataframe(
        spark, [], training.METRICS_SCHEMA
    )

    def pivot_metric(metric: str) -> Column:
        columns = (
            F.max(when(col("model") == name, col(metric))).alias(name)
            for name in MODEL_LABELS.values()
        )
        return struct(lit(metric).alias("item"), *columns)

    outputs = {
        POWER_REPORT: published[POWER_REPORT],
        VOLTAGE_REPORT: published[VOLTAGE_REPORT],
        CIRCUIT_REPORT: published[CIRCUIT_REPORT]
        .select(circuits)
        .selectExpr("string(place + 1)", "figure"),
        _METRICS: metrics.agg(
            array(*map(pivot_metric, ("rmse", "mae", "r2"))).alias("all")
        ).select(inline("all")),
    }
    if _PREDICTIONS in published:
        scored_df = spark.read.parquet(f"{output_dir}/{_SCORED_LINES}")
        outputs[_PREDICTIONS] = scored_df.select(
            "line_text", *map(prediction_name, MODEL_LABELS)
        ).distinct()
    result_df = create_small_dataframe(spark, [], FIGURES_SCHEMA)
    for name, df in outputs.items():
        renamed_df = df.select(lit(name), "*").toDF(
            *result_df.columns[: len(df.columns) + 1]
        )
        result_df = result_df.unionByName(renamed_df, allowMissingColumns=True)
    return result_df


def _read_published_outputs(
    spark: SparkSession, output_dir: str
) -> dict[str, DataFrame]:
    """The published files by name. Without readings to train on there are only the three reports."""
    fs = HadoopFileSystem(spark)
    report_dir = analytics.default_publish_dir(output_dir)
    schemas = {
        POWER_REPORT: "Time string, avg_power double",
        VOLTAGE_REPORT: "Date string, avg_voltage double",
        CIRCUIT_REPORT: ", ".join(f"avg_{circuit} double" for circuit in CIRCUITS),
    }
    outputs = {
        name: read_csv(spark, analytics.report_path(report_dir, name), ddl)
        for name, ddl in schemas.items()
    }
    if fs.exists(path := training.metric_report_path(output_dir)):
        outputs[_METRICS] = read_metric_report(spark, path)
    if fs.exists(path := prediction.predictions_path(output_dir)):
        outputs[_PREDICTIONS] = read_csv(spark, path, prediction.PREDICTIONS_SCHEMA)
    return outputs
