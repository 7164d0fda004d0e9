"""Apply corrections to the current readings table and the fleet's daily voltage report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from meterloom.functions.clock import period_label
from meterloom.functions.parsing import to_day
from meterloom.operators import versions
from meterloom.schema import MEASURES_SCHEMA, VOLTAGE
from meterloom.session import materialize
from meterloom.sources.deliveries import get_pending_deliveries
from meterloom.sources.layout import period_and_meter_partition
from meterloom.sources.snapshots import SnapshotTable


def versions_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the table of latest versions per meter and timestamp, partitioned by day and meter bucket.

    Deletes are kept as tombstones so that a late-arriving duplicate cannot restore a deleted reading.
    """
    schema = (
        "meter_id bigint, reading_ts timestamp_ntz, is_correction boolean, changed_at timestamp_ntz, "
        f"change_id bigint, is_deleted boolean, {MEASURES_SCHEMA}"
    )
    partition_expr = period_and_meter_partition(spark, "reading_ts")
    return SnapshotTable(
        spark, f"{output_dir}/current_readings", schema, versions.KEY, partition_expr
    )


def merge(
    table: SnapshotTable,
    readings: DataFrame,
    corrections: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Merge readings and corrections into the versions table, rewriting only the partitions that change."""
    incoming_df = versions.readings_to_versions(readings).unionByName(
        versions.corrections_to_versions(corrections)
    )
    changes = versions.get_latest_versions(incoming_df)
    if table.exists():
        changes = materialize(changes)
        existing_df, _, _ = table.read_split(changes)
        changes = versions.filter_superseding_versions(changes, existing_df)
    table.merge(changes, versions.latest_version_aggregates(), batch_id)


def merge_new_files(
    spark: SparkSession, readings_path: str, corrections_path: str, output_dir: str
) -> DataFrame:
    """Merge unprocessed reading and correction files, and return the current readings."""
    table = versions_table(spark, output_dir)
    sources = {"meter_readings": readings_path, "reading_corrections": corrections_path}
    log_path = f"{output_dir}/current_readings/deliveries"
    for delivery in get_pending_deliveries(
        spark, sources, log_path, table.last_batch() or 0
    ):
        merge(table, *delivery.tables.values(), delivery.number)
    return versions.get_current_readings(table.read())


def daily_report_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the table holding the fleet-wide count and mean of current voltages, with one row per day."""
    schema = "reading_day date, voltage_count bigint, avg_voltage double"
    partition_expr = period_label(col("reading_day"), "year")
    return SnapshotTable(
        spark,
        f"{output_dir}/fleet_daily_voltage",
        schema,
        ["reading_day"],
        partition_expr,
    )


def _select_report_rows(daily_stats: DataFrame, suffix: str) -> DataFrame:
    return daily_stats.select(
        "reading_day",
        col(f"count_{suffix}").alias("voltage_count"),
        col(f"avg_voltage_{suffix}").alias("avg_voltage"),
    )


def restate_daily_report(
    table: SnapshotTable, readings: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert the report rows for days affected by ``corrections``, and return their before and after values.

    ``corrections`` must contain every correction for those days. Each day is fully recomputed, because subtracting
    an extreme outlier from a stored sum would leave floating-point error behind. If the report does not exist
    yet, the same pass also computes the uncorrected baseline.
    """
    correction_versions = versions.corrections_to_versions(corrections, [VOLTAGE])
    is_first_run = not table.exists()
    if not is_first_run:
        # The broadcast size is bounded: four-digit years span fewer than four million days.
        affected_days = broadcast(
            correction_versions.select(
                col("reading_ts").cast("date").alias("day")
            ).distinct()
        )
        readings = readings.join(affected_days, to_day() == col("day"), "left_semi")
    reading_versions = versions.readings_to_versions(readings, [VOLTAGE])
    daily_stats = materialize(
        versions.daily_voltage_before_and_after(
            reading_versions.unionByName(correction_versions)
        )
    )
    if is_first_run:
        table.replace(_select_report_rows(daily_stats, "before"))
    restated_df = daily_stats.filter(col("corrected_keys") > 0)
    table.upsert(_select_report_rows(restated_df, "after"))
    return restated_df
