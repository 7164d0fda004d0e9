"""Parse raw meter readings into typed columns and profile missing or invalid values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, trim

from meterloom.functions.parsing import to_day, to_hour, to_moment, to_number
from meterloom.schema import FEATURES, MEASURES, MISSING_MARKER, VOLTAGE

PREVIEW_ROWS = 20

_TIME_PARSERS = {"reading_day": to_day, "reading_ts": to_moment, "hour_of_day": to_hour}


def _parse_column(name: str) -> Column:
    return (_TIME_PARSERS[name]() if name in _TIME_PARSERS else to_number(name)).alias(
        name
    )


def parse(
    readings: DataFrame,
    *keep_cols: str | Column,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep_cols`` unchanged, followed by the parsed columns.

    ``required`` and ``optional`` accept measure names, ``reading_day``, ``reading_ts`` or ``hour_of_day``.
    Unparseable values become null, and rows with a null in any required column are dropped.
    """
    if not required:
        return readings.select(*keep_cols, *map(_parse_column, optional))
    # The generator blocks predicate pushdown. Without it, Catalyst would repeat the parsing in the filter.
    return (
        readings.withColumn("_required", struct(*map(_parse_column, required)))
        .select(*keep_cols, inline(array("_required")), *map(_parse_column, optional))
        .dropna(subset=list(required))
    )


def complete_readings(
    readings: DataFrame, *keep_cols: str | Column, required: Sequence[str] = ()
) -> DataFrame:
    """Return the readings a voltage model can use: those where all three features and the voltage are numeric."""
    return parse(readings, *keep_cols, required=[*required, *FEATURES, VOLTAGE])


def typed_readings(readings: DataFrame) -> DataFrame:
    """Parse the date, timestamp and seven measures of every reading."""
    return parse(
        readings,
        "reading_id",
        "meter_id",
        optional=["reading_day", "reading_ts", *MEASURES],
    )


def preview(readings: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` readings by id, with parsed measures and the table's total row count.

    Only the id column is fully scanned. For the other columns, file statistics allow data skipping on those ids.
    """
    first_ids = readings.select("reading_id").orderBy("reading_id").take(num_rows)
    preview_df = readings.filter(
        col("reading_id").isin([reading_id for (reading_id,) in first_ids])
    )
    parsed_df = parse(
        preview_df, "reading_id", "reading_date", "reading_time", optional=MEASURES
    )
    return parsed_df.withColumn("total_rows", readings.select(count("*")).scalar())


def missing_value_profile(readings: DataFrame) -> DataFrame:
    """Count null, blank, missing-marker, numeric and other values per meter and measure, with the numeric range."""

    def profile_measure(measure: str) -> Column:
        text = col(measure)
        number = col(f"{measure}_number")
        blank_count = count_if(text == "")
        marker_count = count_if(text == MISSING_MARKER)
        return struct(
            lit(measure).alias("measure_name"),
            count_if(text.isNull()).alias("null_count"),
            blank_count.alias("blank_count"),
            marker_count.alias("marker_count"),
            count(number).alias("number_count"),
            (count(text) - blank_count - marker_count - count(number)).alias(
                "other_count"
            ),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )

    values_df = readings.select(
        "meter_id",
        *(trim(measure).alias(measure) for measure in MEASURES),
        *(to_number(measure).alias(f"{measure}_number") for measure in MEASURES),
    )
    profiles_df = values_df.groupBy("meter_id").agg(
        array(*map(profile_measure, MEASURES)).alias("profiles")
    )
    return profiles_df.select("meter_id", inline("profiles"))
