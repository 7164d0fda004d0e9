"""Incrementally maintain the daily voltage report for each meter.

The table stores sums and counts, so a late-arriving reading can be merged without rescanning its day. Each
commit records how many batches of the logged source files have been applied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from meterloom.operators.arrivals import arrival_cutoffs, filter_by_arrival
from meterloom.operators.cleaning import parse
from meterloom.schema import VOLTAGE
from meterloom.sources.deliveries import Delivery, get_pending_deliveries
from meterloom.sources.layout import period_and_meter_partition
from meterloom.sources.snapshots import SnapshotTable

BATCHES_PER_DELIVERY = 3

_TABLE_NAME = "meter_daily_totals"
_KEY_COLUMNS = ("meter_id", "reading_day")


def totals_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the table of totals per meter and day, partitioned by month and meter bucket."""
    schema = (
        "meter_id bigint, reading_day date, reading_count bigint, voltage_count bigint, voltage_sum double, "
        "last_received_at timestamp_ntz"
    )
    partition_expr = period_and_meter_partition(spark, "reading_day", "month")
    return SnapshotTable(
        spark, f"{output_dir}/{_TABLE_NAME}", schema, _KEY_COLUMNS, partition_expr
    )


def _merge_aggregates() -> list[Column]:
    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in ("reading_count", "voltage_count", "voltage_sum")
    ]
    return [*sum_exprs, F.max("last_received_at").alias("last_received_at")]


def _aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    return (
        parse(
            readings,
            "meter_id",
            "received_at",
            required=["reading_day"],
            optional=[VOLTAGE],
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("*").alias("reading_count"),
            count(VOLTAGE).alias("voltage_count"),
            F.sum(VOLTAGE).alias("voltage_sum"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _merge_delivery(table: SnapshotTable, delivery: Delivery) -> None:
    """Merge a delivery in batches by arrival time. Cutoffs are deterministic, so committed batches can be skipped."""
    readings = delivery.tables["meter_readings"]
    cutoffs = arrival_cutoffs(readings, BATCHES_PER_DELIVERY)
    batches = [
        filter_by_arrival(readings, start, end)
        for start, end in zip([None, *cutoffs], cutoffs)
    ] or [readings]
    first_batch_id = delivery.number * BATCHES_PER_DELIVERY - len(batches) + 1
    for batch_id, batch_df in enumerate(batches, start=first_batch_id):
        if delivery.starts_over and batch_id == first_batch_id:
            table.replace(_aggregate_daily_totals(batch_df), batch_id)
        else:
            table.merge(
                _aggregate_daily_totals(batch_df), _merge_aggregates(), batch_id
            )


def catch_up(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Merge unprocessed files from the readings table at ``source``, and return the updated report."""
    table = totals_table(spark, output_dir)
    log_path = f"{output_dir}/{_TABLE_NAME}/deliveries"
    last_applied_delivery = (table.last_batch() or 0) // BATCHES_PER_DELIVERY
    for delivery in get_pending_deliveries(
        spark, {"meter_readings": source}, log_path, last_applied_delivery
    ):
        _merge_delivery(table, delivery)
    return report(table)


def report(table: SnapshotTable) -> DataFrame:
    """Return the counts and average voltage per meter and day from the stored totals."""
    avg_voltage = try_divide("voltage_sum", "voltage_count").alias("avg_voltage")
    return table.read().select(
        *_KEY_COLUMNS, "reading_count", "voltage_count", avg_voltage, "last_received_at"
    )
