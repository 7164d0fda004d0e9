"""Update the three recurring reports incrementally instead of recomputing them every two hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from meterloom.operators.reports import STACKED_SCHEMA, build_stacked_reports
from meterloom.sources.snapshots import SnapshotTable
from meterloom.streaming.batches import start_upsert_stream

NAME = "reports"


def _output_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    keys = ["report", "metric", "group_key"]
    return SnapshotTable(
        spark, f"{output_dir}/{NAME}", STACKED_SCHEMA, keys, partition=col("report")
    )


def start(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts all three reports in one atomic commit per micro-batch."""
    table = _output_table(readings.sparkSession, output_dir)
    return start_upsert_stream(
        build_stacked_reports(readings), table, output_dir, NAME, every
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the three stored reports stacked in one DataFrame."""
    return _output_table(spark, output_dir).read()
