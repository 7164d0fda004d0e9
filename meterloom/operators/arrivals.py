"""Split readings into batches by arrival time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterloom.functions.clock import timestamp_ntz_literal


def arrival_cutoffs(readings: DataFrame, num_batches: int) -> list[datetime]:
    """Return the end times of ``num_batches`` equal intervals spanning all arrivals, or ``[]`` for empty input."""
    first, last = readings.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return []
    return [first + (last - first) * i / num_batches for i in range(1, num_batches + 1)]


def filter_by_arrival(
    readings: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return readings with ``start < received_at <= end``, with no lower bound if ``start`` is None."""
    filtered_df = readings.filter(col("received_at") <= timestamp_ntz_literal(end))
    return (
        filtered_df
        if start is None
        else filtered_df.filter(col("received_at") > timestamp_ntz_literal(start))
    )
