"""Reports and statistics over the delivered readings."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.jobs.analytics import publish_reports
from meterloom.operators import load, reports, statistics, timeline
from meterloom.session import materialize, resolve_output_dir
from meterloom.sources.tables import meter_readings


def _publish(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    report = materialize(reports.build_report(meter_readings(spark, data_dir), name))
    publish_reports({name: report}, resolve_output_dir(spark, output_dir))
    return report


def power_by_time_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fleet's load curve: mean active power grouped by the raw time-of-day string."""
    return _publish(spark, data_dir, output_dir, reports.POWER_REPORT)


def voltage_by_date_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean voltage grouped by the raw date string."""
    return _publish(spark, data_dir, output_dir, reports.VOLTAGE_REPORT)


def submetering_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean consumption of the kitchen, laundry and heating circuits."""
    return _publish(spark, data_dir, output_dir, reports.CIRCUIT_REPORT)


def submetering_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the history of the circuit report, which every two-hourly run overwrites."""
    return reports.circuit_means_by_refresh(meter_readings(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean power, voltage and circuit consumption by day, month, year and overall."""
    return reports.calendar_rollup(meter_readings(spark, data_dir))


def power_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly load profile for weekdays and weekends."""
    return load.power_by_clock_hour(meter_readings(spark, data_dir))


def daily_energy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each meter's recorded daily energy into the three circuits and the remainder."""
    return load.daily_energy(meter_readings(spark, data_dir))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily peak load, with the time and voltage at the peak."""
    return load.daily_peaks(meter_readings(spark, data_dir))


def fleet_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's daily coincident peak, and how closely individual meter peaks coincide with it."""
    return load.fleet_daily_peaks(meter_readings(spark, data_dir))


def unusual_load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose load is over three standard deviations from the meter's typical load for that hour."""
    return load.detect_load_outliers(meter_readings(spark, data_dir))


def rolling_power_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's trailing one-hour mean active power."""
    return timeline.rolling_power(meter_readings(spark, data_dir))


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter to 15-minute time-weighted power, energy and coverage, regardless of its sampling rate."""
    return timeline.resample_to_quarter_hours(meter_readings(spark, data_dir))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a meter's voltage was outside the range of 207 V to 253 V."""
    return timeline.find_voltage_excursions(meter_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a meter reported nothing for over an hour or sent only placeholders."""
    return timeline.find_reporting_gaps(meter_readings(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations between measures."""
    return statistics.measure_correlations(meter_readings(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each measure, with a relative rank error of at most 0.001."""
    return statistics.measure_percentiles(meter_readings(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters and readings per month and overall."""
    return statistics.monthly_coverage(meter_readings(spark, data_dir))


def approx_power_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly load curve, with standard errors, from a 10% random sample of the readings."""
    return statistics.sampled_power_by_hour(meter_readings(spark, data_dir))
