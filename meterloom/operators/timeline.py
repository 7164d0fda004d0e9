"""Per-meter time series operators: rolling means, resampling, gap detection, interpolation and voltage excursions.

No window here spans all of a meter's readings. Readings are first aggregated to one row per meter and timestamp,
so a meter-day has at most 86,400 rows regardless of duplicates. Windows are partitioned by day (or hour),
and results that cross midnight are resolved using one or two rows per day.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from meterloom.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from meterloom.functions.parsing import is_number
from meterloom.operators.cleaning import parse
from meterloom.operators.lookup import lookup_join
from meterloom.operators.versions import group_by_key
from meterloom.schema import ACTIVE_POWER, DELIVERY_COLUMNS, VOLTAGE
from meterloom.session import materialize

# Normal supply voltage range: 230 V plus or minus 10%.
MIN_NORMAL_VOLTAGE = 207.0
MAX_NORMAL_VOLTAGE = 253.0

QUARTER_HOUR_SECONDS = 900
MAX_FORWARD_FILL_SECONDS = 1800

_READINGS_PER_TASK = 500_000
_METER_TIMESTAMP_KEY = ("meter_id", "reading_ts")
_METER_DAY_KEY = ("meter_id", "reading_day")


def _cumulative_window(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _with_day(moments: DataFrame) -> DataFrame:
    return moments.withColumn("reading_day", col("reading_ts").cast("date"))


def rolling_power(readings: DataFrame) -> DataFrame:
    """Compute the trailing one-hour mean active power for each meter and timestamp.

    The trailing hour is a prefix of the current clock hour plus a suffix of the previous one. Both are running sums.
    A sliding frame would re-sum up to 3,600 rows for every timestamp, and a difference of running sums would
    lose precision to a single extreme outlier long after it has left the window.

    Each task sorts its rows three times, which takes many times their shuffle size. The partition count therefore
    scales with the number of readings instead of following the session's shuffle partition setting.
    """
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(readings.count() / _READINGS_PER_TASK), parallelism)
    second = col("second")
    lookback_seconds = SECONDS_PER_HOUR - 1
    reading_day = floor(second / SECONDS_PER_DAY)
    timestamp_totals = (
        parse(readings, "meter_id", required=["reading_ts"], optional=[ACTIVE_POWER])
        # Pre-aggregate duplicates per input partition so that a hot key does not overload a single task.
        .withColumn("part", spark_partition_id())
        .repartition(num_partitions, *_METER_TIMESTAMP_KEY, "part")
        .groupBy(*_METER_TIMESTAMP_KEY, "part")
        .agg(
            count(ACTIVE_POWER).alias("values"),
            coalesce(F.sum(ACTIVE_POWER), lit(0.0)).alias("total"),
        )
        .withColumn("second", to_epoch_seconds(col("reading_ts")))
        # Replicate each day's last hour into the next day's partition so that the lookback can cross midnight.
        .withColumn(
            "day",
            explode(
                sequence(
                    reading_day, floor((second + lookback_seconds) / SECONDS_PER_DAY)
                )
            ),
        )
        .repartition(num_partitions, "day", "meter_id")
        .groupBy("day", *_METER_TIMESTAMP_KEY, "second")
        .agg(F.sum("values").alias("values"), F.sum("total").alias("total"))
        .withColumn("hour", floor(second / SECONDS_PER_HOUR))
    )
    by_hour = Window.partitionBy("hour", "day", "meter_id")
    prefix = _cumulative_window(by_hour.orderBy(second))
    suffix = _cumulative_window(by_hour.orderBy(second.desc()))
    lookback_window = (
        Window.partitionBy("day", "meter_id")
        .orderBy(second.desc())
        .rangeBetween(Window.unboundedPreceding, lookback_seconds)
    )
    sums = timestamp_totals.withColumns(
        {f"head_{name}": F.sum(name).over(prefix) for name in ("values", "total")}
    )
    sums = sums.withColumns(
        {f"tail_{name}": F.sum(name).over(suffix) for name in ("values", "total")}
    )

    def rolling_sum(name: str) -> Column:
        starts_in_previous_hour = last("hour").over(lookback_window) < col("hour")
        previous_hour_sum = when(
            starts_in_previous_hour, last(f"tail_{name}").over(lookback_window)
        ).otherwise(0)
        return col(f"head_{name}") + previous_hour_sum

    return (
        sums.withColumns(
            {"power_count": rolling_sum("values"), "power_total": rolling_sum("total")}
        )
        .filter(col("day") == reading_day)
        .select(
            *_METER_TIMESTAMP_KEY,
            "power_count",
            try_divide("power_total", "power_count").alias("rolling_power"),
        )
    )


def resample_to_quarter_hours(readings: DataFrame) -> DataFrame:
    """Compute each meter's covered seconds, time-weighted power and energy per 15-minute interval with coverage.

    The latest delivery's power for each timestamp is forward-filled until the meter's next timestamp, for at most
    30 minutes. A reading without a valid power adds no coverage, but still ends the previous forward fill.
    """
    second, day, quarter, duration = (
        col(name) for name in ("second", "day", "quarter", "held")
    )
    days = sequence(
        floor(second / SECONDS_PER_DAY),
        floor((second + MAX_FORWARD_FILL_SECONDS - 1) / SECONDS_PER_DAY),
    )
    deliveries = parse(
        readings, *DELIVERY_COLUMNS, required=["reading_ts"], optional=[ACTIVE_POWER]
    )
    next_reading_second = lead(second).over(
        Window.partitionBy("day", "meter_id").orderBy(second)
    )
    intervals = (
        group_by_key(deliveries)
        .agg(
            F.max(struct("received_at", "reading_id", ACTIVE_POWER))[
                ACTIVE_POWER
            ].alias("power")
        )
        .withColumn("second", to_epoch_seconds(col("reading_ts")))
        # Replicate each day's last 30 minutes into the next day, then clip each fill interval to its day.
        .withColumn("day", explode(days))
        .withColumn("start", greatest(second, day * SECONDS_PER_DAY))
        .withColumn(
            "end",
            least(
                next_reading_second,
                second + MAX_FORWARD_FILL_SECONDS,
                (day + 1) * SECONDS_PER_DAY,
            ),
        )
        .filter("power IS NOT NULL AND start < end")
    )
    first_quarter = col("start") - pmod("start", lit(QUARTER_HOUR_SECONDS))
    kilowatt_seconds = F.sum(col("power") * duration)
    return (
        intervals.withColumn(
            "quarter",
            explode(sequence(first_quarter, col("end") - 1, lit(QUARTER_HOUR_SECONDS))),
        )
        .withColumn(
            "held",
            least("end", quarter + QUARTER_HOUR_SECONDS) - greatest("start", quarter),
        )
        .groupBy("day", "meter_id", from_epoch_seconds(quarter).alias("interval_start"))
        .agg(
            F.sum(duration).cast("int").alias("covered_seconds"),
            (kilowatt_seconds / F.sum(duration)).alias("avg_power"),
            (kilowatt_seconds / (SECONDS_PER_HOUR / 1000)).alias("energy_wh"),
        )
        .drop("day")
    )


def with_nearest_anchors(moments: DataFrame, condition: Column) -> DataFrame:
    """Return rows matching ``condition`` with their meter's nearest anchors strictly ``before`` and ``after`` them.

    ``moments`` has one row per meter and timestamp. Its ``anchor`` column is null except on anchor rows, where
    it must increase with time: either the timestamp itself or a struct that starts with it. ``condition`` may
    reference the two new columns.
    """

    def nearest_non_null(offset_func: str, name: str, window: WindowSpec) -> Column:
        return expr(f"{offset_func}({name}) IGNORE NULLS").over(window)

    day_window = Window.partitionBy(*_METER_DAY_KEY).orderBy("reading_ts")
    intraday_anchors = _with_day(moments).withColumns(
        {
            "before": nearest_non_null("lag", "anchor", day_window),
            "after": nearest_non_null("lead", "anchor", day_window),
        }
    )
    # Keep rows missing a neighbour: they may match once it is filled in, or be their day's first or last anchor.
    candidates = materialize(
        intraday_anchors.filter(condition | isnull("before") | isnull("after"))
    )
    meter_window = Window.partitionBy("meter_id").orderBy("reading_day")
    cross_day_anchors = (
        candidates.groupBy(*_METER_DAY_KEY)
        .agg(F.min("anchor").alias("opening"), F.max("anchor").alias("closing"))
        .select(
            *_METER_DAY_KEY,
            nearest_non_null("lag", "closing", meter_window).alias("earlier"),
            nearest_non_null("lead", "opening", meter_window).alias("later"),
        )
    )
    return (
        candidates.join(cross_day_anchors, list(_METER_DAY_KEY))
        .withColumns(
            {
                "before": coalesce("before", "earlier"),
                "after": coalesce("after", "later"),
            }
        )
        .filter(condition)
        .select(*moments.columns, "before", "after")
    )


def find_reporting_gaps(
    readings: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find intervals between a meter's valid power readings that are too long or contain only placeholder rows."""
    reading_ts = col("reading_ts")
    per_timestamp = (
        parse(readings, "meter_id", required=["reading_ts"], optional=[ACTIVE_POWER])
        .groupBy(*_METER_TIMESTAMP_KEY)
        .agg(
            count("*").alias("rows"),
            when(count(ACTIVE_POWER) > 0, reading_ts).alias("anchor"),
        )
    )
    is_placeholder = isnull("anchor")
    exceeds_max_gap = seconds_between(reading_ts, col("after")) > max_gap_seconds
    return (
        with_nearest_anchors(per_timestamp, is_placeholder | exceeds_max_gap)
        .groupBy(
            "meter_id",
            coalesce("anchor", "before").alias("gap_start"),
            col("after").alias("gap_end"),
        )
        .agg(
            F.sum(when(is_placeholder, col("rows")).otherwise(0)).alias(
                "placeholder_rows"
            )
        )
        .withColumn("gap_seconds", seconds_between(col("gap_start"), col("gap_end")))
        .dropna(subset="gap_seconds")
        .select("meter_id", "gap_start", "gap_end", "gap_seconds", "placeholder_rows")
    )


def interpolate_voltage(
    readings: DataFrame, max_outage_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Linearly interpolate each missing voltage from the meter's nearest known voltages before and after it."""
    reading_ts = col("reading_ts")
    anchor = when(
        count(VOLTAGE) > 0, struct(reading_ts.alias("ts"), avg(VOLTAGE).alias("volts"))
    )
    per_timestamp = (
        parse(readings, "meter_id", required=["reading_ts"], optional=[VOLTAGE])
        .groupBy(*_METER_TIMESTAMP_KEY)
        .agg(anchor.alias("anchor"), count_if(isnull(VOLTAGE)).alias("holes"))
    )
    before = coalesce("anchor", "before")
    after = coalesce("anchor", "after")
    outage_seconds = seconds_between(before["ts"], after["ts"])
    elapsed_fraction = try_divide(
        seconds_between(before["ts"], reading_ts), outage_seconds
    )
    interpolated = (
        before["volts"] + (after["volts"] - before["volts"]) * elapsed_fraction
    )
    estimates = with_nearest_anchors(per_timestamp, col("holes") > 0).select(
        *_METER_TIMESTAMP_KEY,
        "holes",
        before["ts"].alias("before_ts"),
        after["ts"].alias("after_ts"),
        coalesce(
            "anchor.volts", when(outage_seconds <= max_outage_seconds, interpolated)
        ).alias("estimated_voltage"),
    )
    without_voltage = readings.filter(~is_number(VOLTAGE))
    missing = parse(without_voltage, "reading_id", "meter_id", required=["reading_ts"])
    estimated = lookup_join(
        missing,
        estimates,
        _METER_TIMESTAMP_KEY,
        spread_by="reading_id",
        key_rows="holes",
        row_bytes=128,
    )
    return estimated.select(
        "reading_id",
        *_METER_TIMESTAMP_KEY,
        "before_ts",
        "after_ts",
        "estimated_voltage",
    )


def find_voltage_excursions(
    readings: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Find episodes in which a meter's voltage stayed below or above the normal supply range.

    Readings are deduplicated to the latest delivery per meter and timestamp. An episode ends when the voltage
    returns to normal or crosses to the other side of the range, or after a gap of more than ``max_gap_seconds``.
    """
    volts = col("extreme_voltage")
    direction = col("direction")

    def merge_intervals(
        intervals: DataFrame, group_cols: list[str], adjacent: Column
    ) -> DataFrame:
        """Merge adjacent same-direction intervals in each group that are at most ``max_gap_seconds`` apart."""
        group_window = Window.partitionBy(*group_cols).orderBy("start_ts")
        gap = seconds_between(lag("end_ts").over(group_window), col("start_ts"))
        is_continuation = (
            adjacent
            & (direction == lag(direction).over(group_window))
            & (gap <= max_gap_seconds)
        )
        return (
            intervals.withColumn("starts", ~is_continuation.eqNullSafe(True))
            .filter(direction.isNotNull())
            .withColumn(
                "episode", count_if("starts").over(_cumulative_window(group_window))
            )
            .groupBy(*group_cols, "episode", "direction")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("moment_count").alias("moment_count"),
                when(direction == "low", F.min(volts))
                .otherwise(F.max(volts))
                .alias("extreme_voltage"),
                bool_or("opens_day").alias("opens_day"),
                bool_or("closes_day").alias("closes_day"),
            )
        )

    deliveries = group_by_key(
        parse(
            readings,
            "meter_id",
            "received_at",
            "reading_id",
            required=["reading_ts", VOLTAGE],
        )
    )
    latest = deliveries.agg(
        F.max(struct("received_at", "reading_id", VOLTAGE))[VOLTAGE].alias(
            "extreme_voltage"
        )
    )
    day_window = Window.partitionBy(*_METER_DAY_KEY).orderBy("start_ts")
    excursion_direction = when(volts < MIN_NORMAL_VOLTAGE, "low").when(
        volts > MAX_NORMAL_VOLTAGE, "high"
    )
    point_intervals = (
        _with_day(latest)
        .withColumnRenamed("reading_ts", "start_ts")
        .withColumns(
            {
                "end_ts": col("start_ts"),
                "moment_count": lit(1),
                "direction": excursion_direction,
            }
        )
        .withColumn("opens_day", lag("start_ts").over(day_window).isNull())
        .withColumn("closes_day", lead("start_ts").over(day_window).isNull())
    )
    intraday_episodes = merge_intervals(
        point_intervals, list(_METER_DAY_KEY), adjacent=lit(True)
    )

    # Only a day's first and last intervals can cross midnight; the others stay partitioned by day.
    inner_day = when(~col("opens_day") & ~col("closes_day"), col("reading_day"))
    group_cols = ["meter_id", "inner_day"]
    spans_midnight = col("opens_day") & lag("closes_day").over(
        Window.partitionBy(*group_cols).orderBy("start_ts")
    )
    episodes = merge_intervals(
        intraday_episodes.withColumn("inner_day", inner_day),
        group_cols,
        adjacent=spans_midnight,
    )
    return episodes.select(
        "meter_id", "start_ts", "end_ts", "direction", "moment_count", "extreme_voltage"
    )
