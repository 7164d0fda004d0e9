"""Streaming ingestion of export lines into typed readings, quarantined lines and per-file summaries.

Each micro-batch appends its own summaries without rewriting data. The few files spanning batches are aggregated on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from meterloom.jobs.ingest import with_outcome
from meterloom.operators.export_lines import classify_lines
from meterloom.schema import MEASURES, MEASURES_SCHEMA, TABLE_SCHEMAS
from meterloom.sources.tables import append_batch, read_appended_table
from meterloom.streaming.batches import build_stream_writer

NAME = "file_tallies"

_COUNT_COLUMNS = ("accepted_lines", "rejected_lines", "complete_lines")
_SCHEMA = (
    "file_id bigint, accepted_lines bigint, rejected_lines bigint, complete_lines bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)


def _summarize_by_file(classified_df: DataFrame) -> DataFrame:
    is_complete = sum(isnull(measure).cast("int") for measure in MEASURES) == 0
    return classified_df.groupBy("file_id").agg(
        count("reading_ts").alias("accepted_lines"),
        count("reject_reason").alias("rejected_lines"),
        count_if(is_complete).alias("complete_lines"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )


def start(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each micro-batch's accepted and quarantined lines, then its per-file summaries."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = append_batch(
            batch_df, f"{output_dir}/arrived_lines", batch_id, partition_by=["outcome"]
        )
        append_batch(_summarize_by_file(written_df), f"{output_dir}/{NAME}", batch_id)

    return (
        build_stream_writer(
            with_outcome(classify_lines(lines)), output_dir, NAME, every
        )
        .foreachBatch(write_batch)
        .start()
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the line counts and timestamp range of every file that has data lines."""
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    by_file = read_appended_table(spark, f"{output_dir}/{NAME}", _SCHEMA).groupBy(
        "file_id"
    )
    return by_file.agg(
        *counts, F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def read_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ingested lines, which are partitioned by ``outcome`` (``accepted`` or ``quarantined``)."""
    schema = (
        f"{TABLE_SCHEMAS['export_lines']}, reject_reason string, reading_ts timestamp_ntz, "
        f"{MEASURES_SCHEMA}, outcome string"
    )
    return read_appended_table(spark, f"{output_dir}/arrived_lines", schema)
