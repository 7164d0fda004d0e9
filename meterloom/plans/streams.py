"""Queries that run the streaming jobs until all of a table's available files are processed.

When rerun with the same ``output_dir``, each job processes only the files added since its last run.
"""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from meterloom.models.store import saved_models
from meterloom.session import resolve_output_dir
from meterloom.sources.tables import table_path
from meterloom.streaming import (
    ingest,
    latest,
    model_error,
    refit,
    reports,
    retraining,
    scoring,
    status,
    windows,
)
from meterloom.streaming.batches import await_all, read_file_stream


def _run_until_caught_up(
    job: ModuleType,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str = "meter_readings",
    **options,
) -> DataFrame:
    output_path = resolve_output_dir(spark, output_dir)
    job.start(
        read_file_stream(spark, table_path(data_dir, table), table),
        output_path,
        **options,
    ).awaitTermination()
    return job.read(spark, output_path)


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest export lines as they arrive, quarantine invalid lines and maintain per-file counts."""
    return _run_until_caught_up(
        ingest, spark, data_dir, output_dir, table="export_lines"
    )


def stream_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the three standard reports as readings arrive."""
    return _run_until_caught_up(reports, spark, data_dir, output_dir)


def stream_two_hour_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each meter's readings in two-hour windows, separating out those that arrive over a day late."""
    return _run_until_caught_up(windows, spark, data_dir, output_dir)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings, keeping the latest delivery for each meter and timestamp."""
    return _run_until_caught_up(latest, spark, data_dir, output_dir)


def stream_meter_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each meter's latest state, and flag meters that have not reported for over two hours."""
    return _run_until_caught_up(status, spark, data_dir, output_dir)


def stream_linear_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit each meter's linear voltage model without rereading its history."""
    return _run_until_caught_up(refit, spark, data_dir, output_dir)


def stream_score_voltage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming readings with the three latest saved models."""
    return _run_until_caught_up(
        scoring,
        spark,
        data_dir,
        output_dir,
        models=saved_models(spark, data_dir).newest(),
    )


def stream_model_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the three latest saved models' errors by arrival date."""
    return _run_until_caught_up(
        model_error,
        spark,
        data_dir,
        output_dir,
        models=saved_models(spark, data_dir).newest(),
    )


def stream_retrain_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming readings while retraining and hot-swapping the models at every two-hour boundary."""
    source_path = table_path(data_dir, "meter_readings")
    output_path = resolve_output_dir(spark, output_dir)
    await_all(
        *retraining.start(
            spark, source_path, output_path, first_models=saved_models(spark, data_dir)
        )
    )
    return retraining.read(spark, output_path)
