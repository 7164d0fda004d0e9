"""Parquet tables with atomic commits, for jobs that may be interrupted and retried.

Overwriting Parquet in place deletes the old data before writing and does not record which batch was applied.
Here each write goes to a new directory, and a numbered commit file then records the table's data directories
and the last batch ID. Readers see the previous snapshot until that file appears.
"""

import json
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by

from meterloom.session import cached, fits_broadcast, setting, create_small_dataframe
from meterloom.sources.files import HadoopFileSystem

# Superseded directories are retained for this many further commits so that in-flight reads can finish.
RETAINED_COMMITS = 10

_PARTITION_COLUMN = "part"
_KEY_BYTES = 64
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    batch: int | None = None
    folders: dict[str, str] = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)
    layout: str | None = None


def _union_with_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    return target.withColumn("is_change", lit(False)).unionByName(
        changes.withColumn("is_change", lit(True))
    )


class SnapshotTable:
    """A single-writer table with one row per key.

    ``partition`` is a low-cardinality expression over the keys, such as the day. A merge rewrites only the affected
    partitions, or all of them if the partition expression has changed. ``batch`` IDs must be strictly increasing:
    a write whose ID is not greater than the last committed one is treated as already applied and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._is_partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._is_partitioned else lit("all")
        )
        self._layout = str(self._partition)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch."""
        return self._latest().batch

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there are no commits."""
        return self._read(self._latest().folders.values())

    def read_split(self, changes: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
        """Return the partitions affected by ``changes``, the rest, and the last batch ID, all from one snapshot."""
        commit = self._latest()
        affected_dirs, unaffected_dirs = self._split(
            commit, self._rows_per_part(self._with_part(changes))
        )
        return (
            self._read(affected_dirs),
            self._read(unaffected_dirs.values()),
            commit.batch,
        )

    def size(self) -> int:
        """Return the size in bytes of the latest snapshot's data files."""
        return sum(
            self._files.size(f"{self._path}/data/{directory}")
            for directory in self._latest().folders.values()
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        base_commit = self._latest()
        if self._is_new(batch, base_commit):
            self._commit(self._with_part(df), base_commit, kept={}, batch=batch)

    def merge(
        self, changes: DataFrame, agg_exprs: Sequence[Column], batch: int | None = None
    ) -> None:
        """Merge ``changes``, which must have one row per key, into the table.

        ``agg_exprs`` has one aggregate per non-key column. The aggregates combine each key's existing and
        incoming rows, which are distinguished by the ``is_change`` column.
        """
        base_commit = self._latest()
        if not self._is_new(batch, base_commit):
            return
        if not base_commit.folders:
            self._commit(self._gathered(changes), base_commit, kept={}, batch=batch)
            return
        with cached(self._with_part(changes)) as cached_changes:
            row_counts, changes = self._rows_per_part(
                cached_changes
            ), cached_changes.drop(_PARTITION_COLUMN)
            affected_dirs, unaffected_dirs = self._split(base_commit, row_counts)
            if not affected_dirs:
                merged = self._gathered(changes)
            elif fits_broadcast(sum(row_counts.values()), _KEY_BYTES):
                merged = self._merge_few(self._read(affected_dirs), changes, agg_exprs)
            else:
                merged = self._merge_many(self._read(affected_dirs), changes, agg_exprs)
            self._commit(merged, base_commit, kept=unaffected_dirs, batch=batch)

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert ``changes``, replacing existing rows with matching keys."""
        value_cols = [name for name in changes.columns if name not in self._keys]
        self.merge(
            changes,
            [max_by(name, "is_change").alias(name) for name in value_cols],
            batch,
        )

    @staticmethod
    def _is_new(batch: int | None, base_commit: _Commit) -> bool:
        return batch is None or base_commit.batch is None or batch > base_commit.batch

    @staticmethod
    def _rows_per_part(df: DataFrame) -> dict[str, int]:
        return {
            f"{_PARTITION_COLUMN}={part}": count
            for part, count in df.groupBy(_PARTITION_COLUMN).count().collect()
        }

    def _split(
        self, commit: _Commit, parts: Collection[str]
    ) -> tuple[list[str], dict[str, str]]:
        """Return the directories that may contain keys from partitions ``parts``, and the rest keyed by partition."""
        same_layout = commit.layout == self._layout
        unaffected = {
            part: directory
            for part, directory in commit.folders.items()
            if same_layout and part not in parts
        }
        return [
            directory
            for part, directory in commit.folders.items()
            if part not in unaffected
        ], unaffected

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION_COLUMN, self._partition)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if partitioned, rebalance to avoid small files. Spark splits large partitions."""
        return (
            self._with_part(df).hint("rebalance", _PARTITION_COLUMN)
            if self._is_partitioned
            else self._with_part(df)
        )

    def _merge_few(
        self, target: DataFrame, changes: DataFrame, agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Merge by broadcasting the changed keys, so that unchanged rows are rewritten without a shuffle."""
        keys_df = broadcast(
            changes.select(*(col(key).alias(f"changed_{key}") for key in self._keys))
        )
        join_cond = [col(key).eqNullSafe(col(f"changed_{key}")) for key in self._keys]
        merged = (
            _union_with_changes(target.join(keys_df, join_cond, "semi"), changes)
            .groupBy(*self._keys)
            .agg(*agg_exprs)
        )
        return self._with_part(target.join(keys_df, join_cond, "anti")).unionByName(
            self._gathered(merged)
        )

    def _merge_many(
        self, target: DataFrame, changes: DataFrame, agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Merge with one shuffle for both aggregation and file layout. Range partitioning splits skewed partitions."""
        shuffled = self._with_part(
            _union_with_changes(target, changes)
        ).repartitionByRange(_PARTITION_COLUMN, *self._keys)
        return shuffled.groupBy(_PARTITION_COLUMN, *self._keys).agg(*agg_exprs)

    def _read(self, directories: Collection[str]) -> DataFrame:
        if not directories:
            return create_small_dataframe(self._spark, [], self._schema)
        # By default Spark would launch one listing task per directory.
        with setting(
            self._spark,
            _LISTING_PARALLELISM_CONF,
            str(self._spark.sparkContext.defaultParallelism),
        ):
            return self._spark.read.schema(self._schema).parquet(
                *(f"{self._path}/data/{d}" for d in directories)
            )

    def _latest(self) -> _Commit:
        name = self._files.last_match(f"{self._path}/commits/[0-9]*.json")
        return _load(self._files, f"{self._path}/commits/{name}") if name else _Commit()

    def _commit_file(self, number: int) -> str:
        return f"{self._path}/commits/{number:012}.json"

    def _commit(
        self,
        df: DataFrame,
        base_commit: _Commit,
        kept: dict[str, str],
        batch: int | None,
    ) -> None:
        data_dir = self._files.new_folder(f"{self._path}/data")
        df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(data_dir)
        part_dirs = kept | {
            part: f"{posixpath.basename(data_dir)}/{part}"
            for part in self._files.names(data_dir)
        }
        superseded = sorted(set(base_commit.folders.values()) - set(part_dirs.values()))
        commit = _Commit(
            base_commit.number + 1,
            base_commit.batch if batch is None else batch,
            part_dirs,
            superseded,
            self._layout,
        )
        # Optimistic concurrency: with replace=False, the second of two concurrent writers fails, preventing a lost update.
        self._files.write_text(
            self._commit_file(commit.number), json.dumps(asdict(commit)), replace=False
        )
        self._retire(self._commit_file(commit.number - RETAINED_COMMITS), data_dir)

    def _retire(self, expired_commit: str, latest_dir: str) -> None:
        """Delete an expired commit, the data it superseded, and empty directories, if this process created them."""
        superseded = (
            _load(self._files, expired_commit).superseded
            if self._files.exists(expired_commit)
            else []
        )
        part_dirs = [f"{self._path}/data/{name}" for name in superseded]
        for path in (*part_dirs, expired_commit):
            self._files.remove_if_own(path)
        for data_dir in {latest_dir, *map(posixpath.dirname, part_dirs)}:
            if not self._files.exists(f"{data_dir}/{_PARTITION_COLUMN}=*"):
                self._files.remove_if_own(data_dir)


def find_unreferenced_paths(spark: SparkSession, path: str) -> list[str]:
    """List expired commits and data directories that no retained commit references. Do not call during a write."""
    fs = HadoopFileSystem(spark)
    commits = [f"{path}/commits/{name}" for name in fs.names(f"{path}/commits")]
    if not commits:
        raise ValueError(f"{path} is not a stored table.")
    referenced = {
        directory
        for commit in commits[-RETAINED_COMMITS:]
        for directory in _load(fs, commit).folders.values()
    }
    part_dirs = (
        f"{name}/{part}"
        for name in fs.names(f"{path}/data")
        for part in fs.names(f"{path}/data/{name}")
    )
    return commits[:-RETAINED_COMMITS] + [
        f"{path}/data/{d}" for d in part_dirs if d not in referenced
    ]


def _load(fs: HadoopFileSystem, path: str) -> _Commit:
    return _Commit(**json.loads(fs.read_text(path)))
