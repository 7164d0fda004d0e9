"""Output table for streaming aggregations whose key space grows over time.

A merge rewrites every affected partition, however small the batch. To limit write amplification on large tables,
batches are buffered in a staging table and merged together. Reads include the staged batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterloom.sources.snapshots import SnapshotTable

# Tables up to this size merge every batch immediately.
SMALL_TABLE_BYTES = 1024**3
# Larger tables merge once the staged data reaches this fraction of the table size, or this many batches.
STAGED_SHARE = 0.02
MAX_STAGED_BATCHES = 500


class IncrementalAggregateTable:
    """A table with one row per key, merged using the order-independent aggregates in ``combine``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
        combine: Sequence[Column],
    ):
        self._keys = keys
        self._partition = partition
        self._combine = combine
        self._merged = SnapshotTable(spark, f"{path}/merged", schema, keys, partition)
        self._staged = SnapshotTable(
            spark,
            f"{path}/staged",
            f"{schema}, batch int",
            [*keys, "batch"],
            col("batch"),
        )

    def add(self, changes: DataFrame, batch: int) -> None:
        """Merge or stage a batch's ``changes`` (one row per key), skipping batches that were already applied."""
        last_merged_batch = self._merged.last_batch()
        table_bytes = self._merged.size()
        if last_merged_batch is None or (
            table_bytes <= SMALL_TABLE_BYTES and not self._staged.exists()
        ):
            self._merged.merge(changes, self._combine, batch)
        elif batch > last_merged_batch:
            self._staged.upsert(changes.withColumn("batch", lit(batch)), batch)
            if (
                self._staged.size() >= STAGED_SHARE * table_bytes
                or batch - last_merged_batch >= MAX_STAGED_BATCHES
            ):
                staged_df = self._staged.read().filter(col("batch") > last_merged_batch)
                self._merged.merge(self._combined(staged_df), self._combine, batch)
                self._staged.replace(staged_df.limit(0))

    def read(self) -> DataFrame:
        """Read the result of all batches so far, re-aggregating only the partitions with staged changes."""
        if not self._staged.exists():
            return self._merged.read()
        # Read the staging table first so that a batch being merged concurrently is counted exactly once.
        staged_df = self._staged.read()
        affected_df, unaffected_df, last_merged_batch = self._merged.read_split(
            staged_df
        )
        pending_df = staged_df.filter(col("batch") > last_merged_batch).drop("batch")
        return unaffected_df.unionByName(
            self._combined(affected_df.unionByName(pending_df))
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._combine)
