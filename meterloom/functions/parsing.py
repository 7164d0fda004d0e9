"""Strict parsers for meter text fields. Invalid values become null instead of raising an error.

The parsers take column names. Nearly every query plan uses several of them, so they are written as SQL strings,
which need one JVM call instead of one per operator.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_DECIMAL_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_TIME = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def _decimal_value_sql(col_name: str) -> str:
    """Build SQL to parse a decimal strictly; a plain cast also accepts ``NaN``, ``1.5f``, tabs and hex floats.

    Nearly all values are digits and a decimal point, so a fast path skips the regex, which costs more than the cast.
    This is safe because no other string starting with a digit still parses once an exponent is appended. Failed
    casts are slow, so the other common formats bypass the fast path.
    """
    starts_with_digit = f"{col_name} >= '0' AND {col_name} < ':'"
    needs_regex = " OR ".join(f"contains({col_name}, '{char}')" for char in ", e")
    fast_path_sql = f"CASE WHEN {starts_with_digit} AND NOT ({needs_regex}) THEN {col_name} || 'e0' END"
    fallback_sql = (
        f"CASE WHEN {col_name} RLIKE r'{_DECIMAL_NUMBER}' THEN {col_name} END"
    )
    return f"coalesce(try_cast({fast_path_sql} AS double), try_cast({fallback_sql} AS double))"


def to_number(col_name: str) -> Column:
    """Parse a finite decimal number as a double, allowing leading and trailing spaces.

    Projections and aggregates evaluate the common subexpression once, in a separate small method, which keeps code
    for wide rows within the JVM's compilation size limit. Filters and CASE branches evaluate it three times, so
    filter with ``is_number`` and apply conditionals to the raw strings before parsing.
    """
    value = _decimal_value_sql(col_name)
    return expr(
        f"CASE WHEN {value} > double('-inf') AND {value} < double('inf') THEN {value} END"
    )


def is_number(col_name: str) -> Column:
    """Return whether ``to_number`` can parse the value. The result is never null."""
    return expr(f"(abs({_decimal_value_sql(col_name)}) < double('inf')) IS TRUE")


def _iso_date_sql(date_text: str) -> str:
    day = f"substring_index({date_text}, '/', 1)"
    month = f"substring_index(substring_index({date_text}, '/', 2), '/', -1)"
    return f"concat_ws('-', substring({date_text}, -4), {month}, {day})"


def to_day(date_text: str = "reading_date") -> Column:
    """Parse a valid ``d/M/yyyy`` calendar date, with or without leading zeros."""
    return expr(
        f"CASE WHEN {date_text} RLIKE r'{_DATE}' THEN try_cast({_iso_date_sql(date_text)} AS date) END"
    )


def to_hour(time_text: str = "reading_time") -> Column:
    """Extract the hour (0 to 23) from a valid ``HH:mm:ss`` time."""
    return expr(
        f"CASE WHEN {time_text} RLIKE r'{_TIME}' THEN try_cast(substring({time_text}, 1, 2) AS int) END"
    )


def to_moment(
    date_text: str = "reading_date", time_text: str = "reading_time"
) -> Column:
    """Combine valid date and time strings into a ``timestamp_ntz``."""
    timestamp_sql = (
        f"try_cast({_iso_date_sql(date_text)} || ' ' || {time_text} AS timestamp_ntz)"
    )
    return expr(
        f"CASE WHEN {date_text} RLIKE r'{_DATE}' AND {time_text} RLIKE r'{_TIME}' THEN {timestamp_sql} END"
    )
