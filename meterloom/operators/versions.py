"""Resolve deliveries and corrections to the current record for each meter and timestamp.

Both are converted to *versions* with a single order of precedence: corrections override deliveries, with ties
broken by the latest change time, then the highest id. Deletes are kept as tombstone versions. The latest version
is a plain maximum, so merging is idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from meterloom.operators.cleaning import parse
from meterloom.schema import MEASURES, VOLTAGE

KEY = ("meter_id", "reading_ts")
PRECEDENCE = ("is_correction", "changed_at", "change_id")


def max_row_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that select ``columns`` from each group's maximum row, compared in that column order."""
    max_row = F.max(struct(*columns))
    return [max_row[name].alias(name) for name in columns]


def group_by_key(versions: DataFrame) -> GroupedData:
    """Group by meter and timestamp. Spark sorts to find a maximum row, which is faster with the timestamp first."""
    return versions.groupBy(*reversed(KEY))


def readings_to_versions(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Convert readings with a valid timestamp to versions."""
    return parse(
        readings,
        "meter_id",
        lit(False).alias("is_correction"),
        col("received_at").alias("changed_at"),
        col("reading_id").alias("change_id"),
        lit(False).alias("is_deleted"),
        required=["reading_ts"],
        optional=measures,
    )


def corrections_to_versions(
    corrections: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Convert upserts and deletes with a valid timestamp to versions. Other change kinds are informational only."""
    return parse(
        corrections.filter(col("change_kind").isin("upsert", "delete")),
        "meter_id",
        lit(True).alias("is_correction"),
        col("issued_at").alias("changed_at"),
        col("correction_id").alias("change_id"),
        (col("change_kind") == "delete").alias("is_deleted"),
        required=["reading_ts"],
        optional=measures,
    )


def latest_version_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return aggregates that select the highest-precedence version of each key."""
    return max_row_aggregates([*PRECEDENCE, "is_deleted", *measures])


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version for each meter and timestamp, including tombstones."""
    return group_by_key(versions).agg(
        *latest_version_aggregates(
            [name for name in MEASURES if name in versions.columns]
        )
    )


def filter_superseding_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` versions that have a new key or supersede their key's version in ``existing``."""
    version = struct(*PRECEDENCE, "is_deleted", *MEASURES)
    current = existing.select(
        *(col(key).alias(f"held_{key}") for key in KEY), version.alias("held")
    )
    key_conditions = [col(key) == col(f"held_{key}") for key in KEY]
    return incoming.join(
        current, [*key_conditions, col("held") >= version], "left_anti"
    )


def get_current_readings(latest_versions: DataFrame) -> DataFrame:
    """Drop tombstones from the latest versions and label each remaining reading with its ``origin``."""
    origin = when(col("is_correction"), "correction").otherwise("reading")
    return latest_versions.filter(~col("is_deleted")).select(
        *KEY, *MEASURES, origin.alias("origin")
    )


def daily_voltage_before_and_after(versions: DataFrame) -> DataFrame:
    """Compute the daily count and mean of current voltages, before and after the corrections in ``versions``."""
    version = struct(*PRECEDENCE, when(~col("is_deleted"), col(VOLTAGE)).alias(VOLTAGE))
    latest_by_key = group_by_key(versions).agg(
        F.max(when(~col("is_correction"), version)).alias("before"),
        F.max(version).alias("after"),
    )
    return latest_by_key.groupBy(
        col("reading_ts").cast("date").alias("reading_day")
    ).agg(
        count_if("after.is_correction").alias("corrected_keys"),
        count("before.voltage").alias("count_before"),
        avg("before.voltage").alias("avg_voltage_before"),
        count("after.voltage").alias("count_after"),
        avg("after.voltage").alias("avg_voltage_after"),
    )
