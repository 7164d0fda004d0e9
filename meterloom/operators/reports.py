"""The three standard reports (power by time, voltage by date, circuit means) and their calendar rollups.

Means ignore missing values, and readings are not deduplicated. The standard reports group by the raw date
or time string sent by the meter, so values from a faulty clock appear as separate rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from meterloom.functions.clock import next_refresh, period_label
from meterloom.functions.parsing import to_number
from meterloom.operators.cleaning import parse
from meterloom.schema import ACTIVE_POWER, CIRCUITS, VOLTAGE

# Names under which the three reports are published.
POWER_REPORT = "power_by_hour"
VOLTAGE_REPORT = "avg_voltage_by_day"
CIRCUIT_REPORT = "submetering_stats"

STACKED_SCHEMA = "report string, metric string, group_key string, mean_value double"


class _MeanSpec(NamedTuple):
    report: str
    metric: str
    measure: str
    per: str | None


_MEAN_SPECS = (
    _MeanSpec(POWER_REPORT, "avg_power", ACTIVE_POWER, "reading_time"),
    _MeanSpec(VOLTAGE_REPORT, "avg_voltage", VOLTAGE, "reading_date"),
    *(
        _MeanSpec(CIRCUIT_REPORT, f"avg_{circuit}", circuit, None)
        for circuit in CIRCUITS
    ),
)


def build_report(readings_df: DataFrame, report: str) -> DataFrame:
    """Build one standard report, reading only the columns it needs."""
    specs = [spec for spec in _MEAN_SPECS if spec.report == report]
    group_cols = [specs[0].per] if specs[0].per else []
    return readings_df.groupBy(*group_cols).agg(
        *(avg(to_number(spec.measure)).alias(spec.metric) for spec in specs)
    )


def build_stacked_reports(readings_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All three reports as ``report``, ``metric``, ``group_key``, ``mean_value``, optionally per ``by``.

    One scan and one aggregation serve all three, so this also runs unchanged on a stream.
    """
    group_cols = ["reading_time", "reading_date"]
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in group_cols)).alias(
        "grouped_by"
    )
    aggregated_df = (
        parse(
            readings_df,
            *by,
            *group_cols,
            optional=[spec.measure for spec in _MEAN_SPECS],
        )
        .groupingSets([*([*by, key] for key in group_cols), list(by)], *by, *group_cols)
        .agg(
            grouped_by, *(avg(spec.measure).alias(spec.metric) for spec in _MEAN_SPECS)
        )
    )

    def build_report_rows(key: str | None) -> Column:
        """Return an array of report rows for the ``key`` grouping set, or null for any other grouping set."""
        row_structs = (
            struct(
                lit(spec.report).alias("report"),
                lit(spec.metric).alias("metric"),
                coalesce(*group_cols).alias("group_key"),
                col(spec.metric).alias("mean_value"),
            )
            for spec in _MEAN_SPECS
            if spec.per == key
        )
        return when(col("grouped_by").eqNullSafe(key), array(*row_structs))

    return aggregated_df.select(
        *by, inline(coalesce(*map(build_report_rows, [*group_cols, None])))
    )


def unstack_reports(stacked_df: DataFrame) -> dict[str, DataFrame]:
    """Split the fleet-wide stacked reports into three DataFrames with their published column names."""

    def extract_report(report: str, key: str, metric: str) -> DataFrame:
        return (
            stacked_df.filter(col("report") == report)
            .select("group_key", "mean_value")
            .toDF(key, metric)
        )

    circuit_means = (
        F.max(when(col("metric") == spec.metric, col("mean_value"))).alias(spec.metric)
        for spec in _MEAN_SPECS
        if spec.report == CIRCUIT_REPORT
    )
    return {
        POWER_REPORT: extract_report(POWER_REPORT, "Time", "avg_power"),
        VOLTAGE_REPORT: extract_report(VOLTAGE_REPORT, "Date", "avg_voltage"),
        CIRCUIT_REPORT: stacked_df.agg(*circuit_means),
    }


def _sum_and_count_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return sum and count aggregates per measure, so that merged means are weighted by group size."""
    sums = [F.sum(measure).alias(f"{measure}_sum") for measure in measures]
    return sums + [count(measure).alias(f"{measure}_count") for measure in measures]


def calendar_rollup(readings_df: DataFrame) -> DataFrame:
    """Compute the five means by day, month, year and overall, rolling up daily totals rather than raw readings."""
    measures = [spec.measure for spec in _MEAN_SPECS]
    levels = ("year", "month", "day")
    daily_df = (
        parse(readings_df, required=["reading_day"], optional=measures)
        .groupBy("reading_day")
        .agg(count("*").alias("readings"), *_sum_and_count_aggregates(measures))
        .withColumns(
            {level: period_label(col("reading_day"), level) for level in levels}
        )
    )
    means = [
        try_divide(F.sum(f"{s.measure}_sum"), F.sum(f"{s.measure}_count")).alias(
            s.metric
        )
        for s in _MEAN_SPECS
    ]
    rollup_df = daily_df.rollup(*levels).agg(
        F.sum("readings").alias("reading_count"), *means
    )
    level_names = (when(col(level).isNotNull(), level) for level in reversed(levels))
    return rollup_df.select(
        coalesce(*level_names, lit("all")).alias("period_level"),
        coalesce(*reversed(levels), lit("all")).alias("period_label"),
        "reading_count",
        *(spec.metric for spec in _MEAN_SPECS),
    )


def circuit_means_by_refresh(readings_df: DataFrame) -> DataFrame:
    """Compute cumulative circuit means as of each two-hourly refresh that received new readings."""
    runs_df = (
        parse(
            readings_df,
            next_refresh(col("received_at")).alias("run_at"),
            optional=CIRCUITS,
        )
        .groupBy("run_at")
        .agg(count("*").alias("new_readings"), *_sum_and_count_aggregates(CIRCUITS))
    )
    # An unpartitioned window is safe here: there are at most twelve rows per day, regardless of reading volume.
    window = Window.orderBy("run_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    means = (
        try_divide(
            F.sum(f"{name}_sum").over(window), F.sum(f"{name}_count").over(window)
        ).alias(f"avg_{name}")
        for name in CIRCUITS
    )
    return runs_df.select(
        "run_at",
        "new_readings",
        F.sum("new_readings").over(window).alias("total_readings"),
        *means,
    )
