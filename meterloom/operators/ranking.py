"""Select the top N readings per meter without sorting a very large meter's history in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterloom.operators.skew import find_hot_keys, add_salt


def top_n_per_meter(
    df: DataFrame, order_by: Column, n: int, rank: str, *, source: DataFrame
) -> DataFrame:
    """Return each meter's first ``n`` rows by ``order_by``, then reading id, numbered from 1 in column ``rank``.

    Hot meters are first reduced to the top ``n`` per salt bucket. They are detected from ``source``, the readings
    that ``df`` was derived from, which can be counted without any parsing or scoring.
    """

    def select_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(order_by, "reading_id")
        )
        return candidates_df.withColumn(rank, row_number).filter(col(rank) <= n)

    if (hot_df := find_hot_keys(source.groupBy("meter_id").count())) is not None:
        df = select_top_n(
            add_salt(df, hot_df, "reading_id"), "meter_id", "salt"
        ).select(*df.columns)
    return select_top_n(df, "meter_id")
