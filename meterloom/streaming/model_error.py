"""Track the saved models' error metrics by arrival day to detect model drift as it happens."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from meterloom.models.model import VoltageModel
from meterloom.models.scoring import errors_by
from meterloom.operators.cleaning import complete_readings
from meterloom.sources.snapshots import SnapshotTable
from meterloom.streaming.batches import start_upsert_stream

NAME = "model_errors"


def _output_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema = "model_kind string, arrival_day date, reading_count bigint, bias double, mae double, rmse double"
    return SnapshotTable(
        spark, f"{output_dir}/{NAME}", schema, ["model_kind", "arrival_day"]
    )


def start(
    readings: DataFrame,
    output_dir: str,
    every: str | None = None,
    *,
    models: Mapping[str, VoltageModel],
) -> StreamingQuery:
    """Start a stream that upserts the error metrics of ``models``."""
    complete_df = complete_readings(
        readings, col("received_at").cast("date").alias("arrival_day")
    )
    error_metrics = errors_by(complete_df, models, "arrival_day")
    return start_upsert_stream(
        error_metrics,
        _output_table(readings.sparkSession, output_dir),
        output_dir,
        NAME,
        every,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored error metrics, one row per model kind and arrival day."""
    return _output_table(spark, output_dir).read()
