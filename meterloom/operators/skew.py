"""Mitigate data skew by salting: distribute the rows of hot keys across tasks without splitting other keys.

Adaptive query execution (AQE) is not a substitute. It does not split window partitions, and it does not optimise
a skewed join that is preceded or followed by an aggregation on the same key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from meterloom.functions.draws import random_bucket
from meterloom.session import materialize

MIN_ROWS_PER_SALT = 500_000
MAX_HOT_KEYS = 50_000


def find_hot_keys(counts_df: DataFrame) -> DataFrame | None:
    """Return keys whose row ``count`` is too large for one task, with their number of ``salts``; None if none exist.

    A hot key holds more than ``1 / MAX_HOT_KEYS`` of all rows, so the result is always small enough to broadcast.
    """
    rows_per_salt = greatest(
        counts_df.select(F.sum("count")).scalar() / MAX_HOT_KEYS, lit(MIN_ROWS_PER_SALT)
    )
    salt_counts_df = counts_df.withColumn(
        "salts", ceil(col("count") / rows_per_salt)
    ).drop("count")
    hot_df = materialize(salt_counts_df.filter(col("salts") > 1))
    return None if hot_df.isEmpty() else hot_df


def add_salt(df: DataFrame, hot_df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column: a pseudorandom bucket derived from ``spread_by`` for hot keys, and 0 otherwise."""
    # The "salt" literal keeps the bucket independent of any sample or split that hashed the same column.
    return _with_salt(
        df, hot_df, random_bucket(struct(lit("salt"), spread_by), col("salts"))
    )


def replicate_for_salts(table: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt`` value of its key, for joining to the output of ``add_salt``."""
    return _with_salt(table, hot_df, explode(sequence(lit(0), col("salts") - 1)))


def _with_salt(df: DataFrame, hot_df: DataFrame, salt_expr: Column) -> DataFrame:
    joined_df = df.join(broadcast(hot_df), hot_df.drop("salts").columns, "left").fillna(
        1, "salts"
    )
    return joined_df.withColumn("salt", salt_expr).drop("salts")
