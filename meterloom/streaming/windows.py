"""Aggregate power and voltage per meter in two-hour tumbling windows, with a side output for late readings.

Lateness is determined by each reading's arrival time rather than a watermark, so the result does not
depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.clock import floor_to_hours, hours_interval
from meterloom.operators.cleaning import parse
from meterloom.schema import ACTIVE_POWER, DELIVERY_COLUMNS, VOLTAGE
from meterloom.sources.layout import period_and_meter_partition
from meterloom.sources.tables import append_batch, read_appended_table
from meterloom.streaming.batches import build_stream_writer
from meterloom.streaming.growing import IncrementalAggregateTable

NAME = "windows"
WINDOW_HOURS = 2
ALLOWED_LATENESS_HOURS = 24

_KEY = ("meter_id", "window_start")
_COUNT_COLUMNS = ("on_time_count", "late_count", "power_count", "voltage_count")
_SUM_COLUMNS = ("power_sum", "voltage_sum")


def _output_table(spark: SparkSession, output_dir: str) -> IncrementalAggregateTable:
    aggregate_fields = [f"{name} bigint" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in (*_SUM_COLUMNS, "min_voltage")
    ]
    schema = (
        f"meter_id bigint, window_start timestamp_ntz, {', '.join(aggregate_fields)}"
    )
    merge_exprs = [
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *_SUM_COLUMNS)),
        F.min("min_voltage").alias("min_voltage"),
    ]
    partition = period_and_meter_partition(spark, "window_start")
    return IncrementalAggregateTable(
        spark, f"{output_dir}/{NAME}", schema, _KEY, partition, merge_exprs
    )


def _assign_windows(readings: DataFrame) -> DataFrame:
    return (
        parse(
            readings,
            *DELIVERY_COLUMNS,
            required=["reading_ts"],
            optional=[ACTIVE_POWER, VOLTAGE],
        )
        .withColumn("window_start", floor_to_hours(col("reading_ts"), WINDOW_HOURS))
        .withColumn(
            "is_late",
            col("received_at")
            > col("window_start")
            + hours_interval(WINDOW_HOURS + ALLOWED_LATENESS_HOURS),
        )
    )


def _aggregate_windows(windowed_df: DataFrame) -> DataFrame:
    def null_if_late(measure: str) -> Column:
        return when(~col("is_late"), col(measure))

    return windowed_df.groupBy(*_KEY).agg(
        count_if(~col("is_late")).alias("on_time_count"),
        count_if("is_late").alias("late_count"),
        count(null_if_late(ACTIVE_POWER)).alias("power_count"),
        count(null_if_late(VOLTAGE)).alias("voltage_count"),
        F.sum(null_if_late(ACTIVE_POWER)).alias("power_sum"),
        F.sum(null_if_late(VOLTAGE)).alias("voltage_sum"),
        F.min(null_if_late(VOLTAGE)).alias("min_voltage"),
    )


def start(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the window aggregates and append its late readings to the side output."""
    table = _output_table(readings.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            _assign_windows(batch_df).filter("is_late").drop("is_late"),
            f"{output_dir}/late_readings",
            batch_id,
        )
        table.add(_aggregate_windows(_assign_windows(batch_df)), batch_id)

    # Spark cannot prune columns through foreachBatch, so select only the required ones up front.
    projected_df = readings.select(
        *DELIVERY_COLUMNS, "reading_date", "reading_time", ACTIVE_POWER, VOLTAGE
    )
    return (
        build_stream_writer(projected_df, output_dir, NAME, every)
        .foreachBatch(write_batch)
        .start()
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the window aggregates; the averages and minimum exclude late readings."""
    aggregates = _output_table(spark, output_dir).read()
    return aggregates.select(
        *_KEY,
        "on_time_count",
        "late_count",
        try_divide("power_sum", "power_count").alias("avg_power"),
        try_divide("voltage_sum", "voltage_count").alias("avg_voltage"),
        "min_voltage",
    )


def read_late_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the readings that arrived more than a day after their window ended."""
    schema = (
        "reading_id bigint, meter_id bigint, received_at timestamp_ntz, reading_ts timestamp_ntz, "
        f"{ACTIVE_POWER} double, {VOLTAGE} double, window_start timestamp_ntz"
    )
    return read_appended_table(spark, f"{output_dir}/late_readings", schema)
