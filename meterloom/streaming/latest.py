"""Deduplicate re-sent readings, keeping the latest delivery per meter and timestamp with no lateness limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from meterloom.operators.cleaning import parse
from meterloom.operators.versions import KEY, group_by_key, max_row_aggregates
from meterloom.schema import MEASURES, MEASURES_SCHEMA
from meterloom.sources.layout import period_and_meter_partition
from meterloom.streaming.batches import build_stream_writer
from meterloom.streaming.growing import IncrementalAggregateTable

NAME = "latest_readings"


def _latest_and_count_aggregates() -> list[Column]:
    return [
        *max_row_aggregates(["received_at", "reading_id", *MEASURES]),
        F.sum("delivery_count").alias("delivery_count"),
    ]


def _output_table(spark: SparkSession, output_dir: str) -> IncrementalAggregateTable:
    schema = (
        "meter_id bigint, reading_ts timestamp_ntz, received_at timestamp_ntz, reading_id bigint, "
        f"{MEASURES_SCHEMA}, delivery_count bigint"
    )
    partition = period_and_meter_partition(spark, "reading_ts")
    return IncrementalAggregateTable(
        spark,
        f"{output_dir}/{NAME}",
        schema,
        KEY,
        partition,
        _latest_and_count_aggregates(),
    )


def start(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch into the output table."""
    table = _output_table(readings.sparkSession, output_dir)
    deliveries = parse(
        readings,
        "meter_id",
        "received_at",
        "reading_id",
        required=["reading_ts"],
        optional=MEASURES,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            group_by_key(batch_df.withColumn("delivery_count", lit(1))).agg(
                *_latest_and_count_aggregates()
            ),
            batch_id,
        )

    return (
        build_stream_writer(deliveries, output_dir, NAME, every)
        .foreachBatch(upsert_batch)
        .start()
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest delivery and the delivery count for each meter and timestamp."""
    return _output_table(spark, output_dir).read().drop("received_at")
