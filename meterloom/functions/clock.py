"""Date and time arithmetic for meter timestamps, which have no time zone.

``date_trunc`` and ``unix_timestamp`` use the session time zone and shift timestamps that fall into a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, minute, second, substring, window

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
REFRESH_INTERVAL_HOURS = 2


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval literal for the given number of hours."""
    return lit(timedelta(hours=hours))


def floor_to_hours(timestamp: Column, window_hours: int = 1) -> Column:
    """Floor a non-null ``timestamp`` to the start of its tumbling window. ``window_hours`` must divide 24."""
    return window(timestamp, f"{window_hours} hours").start


def next_refresh(timestamp: Column) -> Column:
    """Return the first two-hourly refresh time strictly after ``timestamp``, which must not be null."""
    return window(timestamp, f"{REFRESH_INTERVAL_HOURS} hours").end


def second_of_hour(timestamp: Column) -> Column:
    """Return the whole seconds elapsed since the start of the hour."""
    return minute(timestamp) * 60 + second(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of ``to_epoch_seconds``."""
    return (
        timestamp_ntz_literal(datetime(1970, 1, 1))
        + lit(timedelta(seconds=1)) * epoch_seconds
    )


def period_label(timestamp: Column, granularity: str) -> Column:
    """Format a date or timestamp as its ``year`` (``2023``), ``month`` (``2023-03``) or ``day`` (``2023-03-05``)."""
    prefix_length = {"year": 4, "month": 7, "day": 10}[granularity]
    return substring(timestamp.cast("date").cast("string"), 1, prefix_length)
