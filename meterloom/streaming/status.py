"""Track each meter's latest status and flag meters that have stopped reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.clock import REFRESH_INTERVAL_HOURS, hours_interval
from meterloom.operators.cleaning import parse
from meterloom.schema import VOLTAGE
from meterloom.sources.layout import meter_partition
from meterloom.sources.snapshots import SnapshotTable
from meterloom.streaming.batches import start_upsert_stream

NAME = "meter_status"


def _output_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema = (
        "meter_id bigint, reading_count bigint, last_received_at timestamp_ntz, "
        "latest_ts timestamp_ntz, latest_voltage double"
    )
    return SnapshotTable(
        spark, f"{output_dir}/{NAME}", schema, ["meter_id"], meter_partition(spark)
    )


def start(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts meter status. The latest voltage is chosen by event time, not arrival time."""
    has_voltage = isnotnull("reading_ts") & isnotnull(VOLTAGE)
    latest_reading = F.max(
        when(has_voltage, struct("reading_ts", "received_at", "reading_id", VOLTAGE))
    )
    status = (
        parse(
            readings,
            "meter_id",
            "reading_id",
            "received_at",
            optional=["reading_ts", VOLTAGE],
        )
        .groupBy("meter_id")
        .agg(
            count("*").alias("reading_count"),
            F.max("received_at").alias("last_received_at"),
            latest_reading["reading_ts"].alias("latest_ts"),
            latest_reading[VOLTAGE].alias("latest_voltage"),
        )
    )
    return start_upsert_stream(
        status,
        _output_table(readings.sparkSession, output_dir),
        output_dir,
        NAME,
        every,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the status table; a meter is ``silent`` if its last arrival lags the fleet's by over two hours."""
    status = _output_table(spark, output_dir).read()
    max_received_at = status.select(F.max("last_received_at")).scalar()
    return status.withColumn(
        "silent",
        col("last_received_at") + hours_interval(REFRESH_INTERVAL_HOURS)
        < max_received_at,
    )
