"""Data quality checks for implausible and late-arriving readings, which parse cleanly and reach reports unnoticed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from meterloom.functions.clock import SECONDS_PER_DAY, next_refresh, seconds_between
from meterloom.operators.cleaning import parse
from meterloom.operators.load import WH_PER_KW_MINUTE
from meterloom.schema import ACTIVE_POWER, CIRCUITS, INTENSITY, MEASURES, VOLTAGE

# Relative and absolute tolerances that allow for the meters' accuracy class and for rounding.
TOLERANCE = 1.1
ROUNDING_KW = 0.05
ROUNDING_WH = 3.0

# A longer delay between a reading's timestamp and its arrival indicates that the meter's clock was reset.
MAX_PLAUSIBLE_DELAY_SECONDS = 366 * SECONDS_PER_DAY


def implausible_readings(readings_df: DataFrame) -> DataFrame:
    """Return one row per reading and detected ``fault``. A check passes if any of its inputs is missing."""
    power = col(ACTIVE_POWER)
    delay = seconds_between(col("reading_ts"), col("received_at"))
    apparent_power = col(VOLTAGE) * col(INTENSITY) / 1000
    circuits_wh = sum(map(col, CIRCUITS))
    total_wh = F.abs(power) * WH_PER_KW_MINUTE
    checks = {
        "negative_power": power < 0,
        "power_above_apparent": F.abs(power) > apparent_power * TOLERANCE + ROUNDING_KW,
        "circuits_above_total": circuits_wh > total_wh * TOLERANCE + ROUNDING_WH,
        "clock_ahead": delay < 0,
        "clock_reset": delay > MAX_PLAUSIBLE_DELAY_SECONDS,
    }
    faults = array(*(when(condition, fault) for fault, condition in checks.items()))
    parsed_df = parse(
        readings_df,
        "reading_id",
        "meter_id",
        "received_at",
        optional=["reading_ts", *MEASURES],
    )
    return parsed_df.select(
        "reading_id", "meter_id", explode(faults).alias("fault")
    ).dropna(subset="fault")


def delivery_delays(readings_df: DataFrame) -> DataFrame:
    """Count each meter's readings by lateness, measured from the first refresh after the reading's timestamp.

    Late-arriving readings change days that were already published; this shows for how long and from which meters.
    """
    parsed_df = parse(readings_df, "meter_id", "received_at", required=["reading_ts"])
    with_deadline_df = parsed_df.withColumn("due_at", next_refresh(col("reading_ts")))
    seconds_late = seconds_between(col("due_at"), col("received_at"))
    is_on_time = col("received_at") < col("due_at")
    return with_deadline_df.groupBy("meter_id").agg(
        count("*").alias("reading_count"),
        count_if(is_on_time).alias("in_time"),
        count_if(~is_on_time & (seconds_late < SECONDS_PER_DAY)).alias("late_by_hours"),
        count_if(
            (seconds_late >= SECONDS_PER_DAY) & (seconds_late < 7 * SECONDS_PER_DAY)
        ).alias("late_by_days"),
        count_if(seconds_late >= 7 * SECONDS_PER_DAY).alias("late_by_weeks"),
    )
