"""Skew-aware joins to lookup tables that have one row per key and grow with the fleet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from meterloom.operators.skew import find_hot_keys, replicate_for_salts, add_salt
from meterloom.session import fits_broadcast, materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    key_rows: str | None = None,
    row_bytes: int = 64,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df``, which has one row of at most ``row_bytes`` per join key.

    The lookup table is counted and, if small enough, broadcast to avoid shuffling ``df``. Otherwise
    both sides are shuffled, and rows with hot keys are salted by their ``spread_by`` column.
    ``key_rows`` names a lookup column holding each key's row count in ``df``, which avoids recounting.
    """
    lookup_df, on = materialize(lookup_df), list(on)
    if fits_broadcast(lookup_df.count(), row_bytes):
        return df.join(broadcast(lookup_df), on, how)
    hot_df = find_hot_keys(
        lookup_df.select(*on, col(key_rows).alias("count"))
        if key_rows
        else df.groupBy(*on).count()
    )
    if hot_df is None:
        return df.join(lookup_df, on, how)
    return (
        add_salt(df, hot_df, spread_by)
        .join(replicate_for_salts(lookup_df, hot_df), [*on, "salt"], how)
        .drop("salt")
    )
