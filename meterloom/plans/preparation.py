"""Data preparation queries: casting, profiling, imputing, splitting and sampling the delivered readings."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.jobs.zero_fill import write_zero_filled
from meterloom.operators import cleaning, load, quality, sampling, timeline
from meterloom.session import resolve_output_dir
from meterloom.sources.tables import meter_readings, replace_table


def typed_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all readings with typed columns; malformed values become null and no rows are dropped."""
    typed = cleaning.typed_readings(meter_readings(spark, data_dir))
    return replace_table(typed, resolve_output_dir(spark, output_dir), "typed_readings")


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the 20 typed readings with the smallest ids."""
    return cleaning.preview(meter_readings(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values that fail numeric parsing, by cause, for each meter and measure."""
    return cleaning.missing_value_profile(meter_readings(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that parse but have inconsistent measures or an implausible timestamp."""
    return quality.implausible_readings(meter_readings(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each meter's readings arrived too late for their scheduled refresh, and by how much."""
    return quality.delivery_delays(meter_readings(spark, data_dir))


def fill_missing_with_zero(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings with missing measures filled with zero, and report the effect on each mean."""
    return write_zero_filled(
        meter_readings(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def fill_from_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's active power, imputing missing values from the meter's hourly load profile."""
    return load.fill_from_hourly_profile(meter_readings(spark, data_dir))


def interpolate_missing_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing voltages across outages of up to an hour."""
    return timeline.interpolate_voltage(meter_readings(spark, data_dir))


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete readings as features and a label, partitioned by train/test split."""
    features = sampling.feature_table(meter_readings(spark, data_dir))
    return replace_table(
        features,
        resolve_output_dir(spark, output_dir),
        "features",
        partition_by=["split_name"],
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random 80/20 split of the complete readings."""
    return sampling.random_split(meter_readings(spark, data_dir))


def sample_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of exactly 500 complete readings from the whole fleet."""
    return sampling.sample_fixed_size(meter_readings(spark, data_dir))


def sample_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 500 complete readings per meter."""
    return sampling.sample_per_meter(meter_readings(spark, data_dir))
