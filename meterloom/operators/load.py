"""Household load analysis: hourly profiles, daily energy, peak demand and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    minute,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
    window,
)

from meterloom.functions.parsing import is_number
from meterloom.operators.cleaning import parse
from meterloom.operators.lookup import lookup_join
from meterloom.schema import ACTIVE_POWER, CIRCUITS, VOLTAGE

HOURS_OF_DAY = range(24)
WH_PER_KW_MINUTE = 1000 / 60
_SATURDAY = 5


def power_by_clock_hour(readings_df: DataFrame) -> DataFrame:
    """Aggregate fleet load by hour of day, separately for weekdays and weekends."""
    reading_ts = col("reading_ts")
    power = col(ACTIVE_POWER)
    day_type = when(weekday(reading_ts.cast("date")) >= _SATURDAY, "weekend").otherwise(
        "weekday"
    )
    return (
        parse(readings_df, "meter_id", required=["reading_ts"], optional=[ACTIVE_POWER])
        .groupBy(day_type.alias("day_type"), F.hour(reading_ts).alias("hour_of_day"))
        .agg(
            count(power).alias("power_count"),
            count_distinct(when(power.isNotNull(), col("meter_id"))).alias(
                "meter_count"
            ),
            avg(power).alias("avg_power"),
            F.max(power).alias("max_power"),
        )
    )


def daily_energy(readings_df: DataFrame) -> DataFrame:
    """Compute watt-hours per meter and day: the total, each of the three circuits, and the remainder.

    Readings are first averaged per minute, so logging every second does not inflate the totals.
    """
    measures = [ACTIVE_POWER, *CIRCUITS]
    reading_ts = col("reading_ts")
    minute_means_df = (
        parse(readings_df, "meter_id", required=["reading_ts", *measures])
        .groupBy(
            "meter_id",
            reading_ts.cast("date").alias("reading_day"),
            F.hour(reading_ts),
            minute(reading_ts),
        )
        .agg(*(avg(measure).alias(measure) for measure in measures))
    )
    circuit_sums = {
        f"circuit_{i}_wh": F.sum(name) for i, name in enumerate(CIRCUITS, start=1)
    }
    total_wh = F.sum(ACTIVE_POWER) * WH_PER_KW_MINUTE
    return minute_means_df.groupBy("meter_id", "reading_day").agg(
        count("*").alias("logged_minutes"),
        total_wh.alias("total_wh"),
        *(energy.alias(name) for name, energy in circuit_sums.items()),
        (total_wh - sum(circuit_sums.values())).alias("other_wh"),
    )


def daily_peaks(readings_df: DataFrame) -> DataFrame:
    """Return each meter's daily peak load and load factor, breaking ties by earliest timestamp."""
    sort_key = struct(
        (-col(ACTIVE_POWER)).alias("negated_power"), "reading_ts", "reading_id", VOLTAGE
    )
    daily_df = (
        parse(
            readings_df,
            "meter_id",
            "reading_id",
            required=["reading_ts", ACTIVE_POWER],
            optional=[VOLTAGE],
        )
        .groupBy("meter_id", col("reading_ts").cast("date").alias("reading_day"))
        .agg(F.min(sort_key).alias("peak"), avg(ACTIVE_POWER).alias("avg_power"))
    )
    peak_power = -col("peak.negated_power")
    return daily_df.select(
        "meter_id",
        "reading_day",
        peak_power.alias("peak_power"),
        col("peak.reading_ts").alias("peak_ts"),
        col("peak.voltage").alias("voltage_at_peak"),
        "avg_power",
        when(peak_power > 0, col("avg_power") / peak_power).alias("load_factor"),
    )


def fleet_daily_peaks(readings_df: DataFrame) -> DataFrame:
    """Return each day's 15-minute window with the highest fleet load, breaking ties by earliest start.

    Each meter contributes its mean load per window, regardless of logging frequency. ``coincidence`` is the fleet
    peak divided by the sum of the individual meter peaks: 1 if all meters peak in the same window.
    """
    windowed_df = (
        parse(readings_df, "meter_id", required=["reading_ts", ACTIVE_POWER])
        .groupBy("meter_id", window("reading_ts", "15 minutes").start.alias("start"))
        .agg(avg(ACTIVE_POWER).alias("load"))
        .withColumn("reading_day", col("start").cast("date"))
    )
    is_window_group = isnotnull("start")
    sort_key = struct((-col("joint_load")).alias("negated_load"), "start", "meters")
    grouping_sets = [["reading_day", "start"], ["reading_day", "meter_id"]]
    daily_df = (
        windowed_df.groupingSets(grouping_sets, "reading_day", "start", "meter_id")
        .agg(
            F.sum("load").alias("joint_load"),
            count("*").alias("meters"),
            F.max("load").alias("own_peak"),
        )
        .groupBy("reading_day")
        .agg(
            F.min(when(is_window_group, sort_key)).alias("peak"),
            F.sum(when(~is_window_group, col("own_peak"))).alias("own_peaks"),
        )
    )
    peak_power = -col("peak.negated_load")
    return daily_df.select(
        "reading_day",
        col("peak.start").alias("peak_start"),
        peak_power.alias("peak_power"),
        col("peak.meters").alias("meter_count"),
        when(col("own_peaks") > 0, peak_power / col("own_peaks")).alias("coincidence"),
    )


def hourly_profiles(power_df: DataFrame) -> DataFrame:
    """Compute each meter's ``mean_power`` and ``hourly_power``, an array of 24 means (null for hours without data).

    ``power_df`` must have ``meter_id``, ``hour_of_day`` and active power. Null hours affect only ``mean_power``.
    """
    hourly_df = power_df.groupBy("meter_id", "hour_of_day").agg(
        F.sum(ACTIVE_POWER).alias("total"),
        count(ACTIVE_POWER).alias("values"),
        avg(ACTIVE_POWER).alias("mean"),
    )
    hourly_means = (
        F.max(when(col("hour_of_day") == hour, col("mean"))) for hour in HOURS_OF_DAY
    )
    return hourly_df.groupBy("meter_id").agg(
        try_divide(F.sum("total"), F.sum("values")).alias("mean_power"),
        array(*hourly_means).alias("hourly_power"),
    )


def fill_from_hourly_profile(readings_df: DataFrame) -> DataFrame:
    """Impute missing active power with the meter's mean for that hour, falling back to its overall mean.

    Only readings with missing power are joined to the profiles; the rest keep their measured value.
    """
    power = col(ACTIVE_POWER)
    id_cols = ["reading_id", "meter_id"]
    profiles_df = hourly_profiles(
        parse(
            readings_df, "meter_id", required=[ACTIVE_POWER], optional=["hour_of_day"]
        )
    )
    missing_df = parse(
        readings_df.filter(~is_number(ACTIVE_POWER)), *id_cols, optional=["hour_of_day"]
    )
    hour_mean = get("hourly_power", "hour_of_day")
    meter_mean = col("mean_power")
    fill_source = (
        when(hour_mean.isNotNull(), "meter_hour")
        .when(meter_mean.isNotNull(), "meter")
        .otherwise("none")
    )
    imputed_df = lookup_join(
        missing_df, profiles_df, ["meter_id"], spread_by="reading_id", row_bytes=256
    ).select(
        *id_cols,
        coalesce(hour_mean, meter_mean).alias("filled_power"),
        fill_source.alias("fill_source"),
    )
    measured_df = parse(readings_df, *id_cols, required=[ACTIVE_POWER]).select(
        *id_cols, power.alias("filled_power"), lit("measured").alias("fill_source")
    )
    return measured_df.unionByName(imputed_df)


def detect_load_outliers(
    readings_df: DataFrame, min_readings: int = 30, z_threshold: float = 3.0
) -> DataFrame:
    """Return readings more than ``z_threshold`` standard deviations from their meter's mean for that hour of day."""
    power = col(ACTIVE_POWER)
    keys = ["meter_id", "hour_of_day"]
    power_df = parse(
        readings_df, "reading_id", "meter_id", required=["hour_of_day", ACTIVE_POWER]
    )
    baseline_df = (
        power_df.groupBy(*keys)
        .agg(
            count("*").alias("readings"),
            avg(power).alias("usual_power"),
            when(F.min(power) < F.max(power), stddev_samp(power)).alias("spread"),
        )
        .filter((col("readings") >= min_readings) & (col("spread") > 0))
    )
    z_score = (power - col("usual_power")) / col("spread")
    return (
        lookup_join(
            power_df,
            baseline_df,
            keys,
            spread_by="reading_id",
            how="inner",
            key_rows="readings",
        )
        .select(
            "reading_id",
            *keys,
            power.alias("active_power"),
            "usual_power",
            z_score.alias("z_score"),
        )
        .filter(F.abs("z_score") > z_threshold)
    )
