"""Distributed row indexing and running sums that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

from meterloom.session import (
    SHUFFLE_PARTITIONS_CONF,
    materialize,
    create_small_dataframe,
)


def with_exclusive_running_sum(
    df: DataFrame,
    group_col: str,
    value: Column,
    output_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over preceding rows with the same ``group_col``, ordered by ``draw``.

    The ``draw`` column is uniform over [0, 1), so range bucketing splits each group evenly, with one bucket per shuffle
    partition. Only the bucket totals are combined in a single task. The result is independent of the bucket count.
    """
    num_buckets = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    df = df.withColumn("cell", floor(col("draw") * num_buckets))
    bucket_totals = df.groupBy(group_col, "cell").agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(group_col).orderBy("cell"))
    offsets = bucket_totals.select(
        group_col, "cell", (running_total - col("total")).alias("before_cell")
    )
    bucket_window = (
        Window.partitionBy(group_col, "cell")
        .orderBy("draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = col("before_cell") + F.sum(value).over(bucket_window) - value
    return (
        df.join(offsets, [group_col, "cell"])
        .withColumn(output_col, exclusive_sum)
        .drop("cell", "before_cell")
    )


def with_row_index(df: DataFrame, order_by: Column, output_col: str) -> DataFrame:
    """Add ``output_col``: a zero-based row index ordered by ``order_by``, using a range-partitioned sort."""
    position_cols = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    start_indices = accumulate((count for _, _, count in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    ]
    joined_df = sorted_df.join(
        broadcast(
            create_small_dataframe(df.sparkSession, offsets, "part int, shift long")
        ),
        "part",
    )
    return joined_df.select(
        *df.columns, (col("serial") + col("shift")).alias(output_col)
    )
