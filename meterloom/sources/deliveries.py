"""Track which source files an incremental job has ingested.

Neither modification time nor event time identifies a new file: backfills are backdated, and one upload may span
several files. Jobs therefore record the files in a write-ahead log of numbered deliveries before applying them.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, regexp_replace, unix_millis, xxhash64
from pyspark.sql.types import StructType

from meterloom.schema import TABLE_SCHEMAS
from meterloom.session import many_small_files
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.tables import append_batch, read_appended_table, read_files

log = logging.getLogger(__name__)

_LOG_SCHEMA = "table string, name string, path string, length bigint, modified bigint, starts_over boolean"


class Delivery(NamedTuple):
    """Rows from a batch of files, by input table. ``starts_over`` marks a full reload instead of an incremental one."""

    number: int
    tables: dict[str, DataFrame]
    starts_over: bool


def list_files(
    spark: SparkSession, source: str, *, recursive: bool = True
) -> DataFrame:
    """List the files at ``source`` with their ``name`` (relative path), ``path``, ``length`` and ``modified``."""
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=recursive)
    name = regexp_replace(
        "path", f"^\\Q{HadoopFileSystem(spark).qualified(source)}\\E/?", ""
    )
    return files_df.select(
        name.alias("name"),
        "path",
        "length",
        unix_millis("modificationTime").alias("modified"),
    )


def fingerprint(spark: SparkSession, source: str) -> str:
    """Return a hex digest of file metadata that changes when a file at ``source`` is added, modified or deleted."""
    with many_small_files(spark):
        (digest,) = (
            list_files(spark, source)
            .agg(F.hex(bit_xor(xxhash64("name", "length", "modified"))))
            .first()
        )
    return digest or "0"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_pending_deliveries(
    spark: SparkSession, sources: Mapping[str, str], log_path: str, applied: int
) -> list[Delivery]:
    """Log any new files as a delivery and return all deliveries after ``applied``, including those of interrupted runs.

    ``sources`` maps input table names to paths. If a logged file was modified in place, the new delivery is a full
    reload. Files deleted from a source are ignored.
    """
    fs, last_logged = HadoopFileSystem(spark), applied
    while fs.exists(f"{log_path}/batch={last_logged + 1}"):
        last_logged += 1
    listings = (
        list_files(spark, path).withColumn("table", lit(table))
        for table, path in sources.items()
    )
    new_files = current_files = reduce(DataFrame.unionByName, listings)
    full_reload = False
    if last_logged:
        logged_files = read_appended_table(spark, log_path, _LOG_SCHEMA)
        new_files = current_files.join(
            logged_files, ["table", "name", "length", "modified"], "left_anti"
        )
        if full_reload := not new_files.join(
            logged_files, ["table", "name"], "left_semi"
        ).isEmpty():
            log.warning(
                "A file logged in %s has changed, so all files are taken again.",
                log_path,
            )
            new_files = current_files
    if not last_logged or not new_files.isEmpty():
        last_logged += 1
        append_batch(
            new_files.withColumn("starts_over", lit(full_reload)), log_path, last_logged
        )

    def load_delivery(number: int) -> Delivery:
        entries = read_appended_table(
            spark, f"{log_path}/batch={number}", _LOG_SCHEMA
        ).collect()
        tables = {
            table: _read(spark, table, source, entries)
            for table, source in sources.items()
        }
        return Delivery(number, tables, any(entry.starts_over for entry in entries))

    return [load_delivery(number) for number in range(applied + 1, last_logged + 1)]


def _read(
    spark: SparkSession, table: str, source: str, entries: Sequence[Row]
) -> DataFrame:
    """Read a table's logged files, using partition discovery only if a partition column is part of its schema."""
    files = [entry for entry in entries if entry.table == table]
    columns = StructType.fromDDL(TABLE_SCHEMAS[table]).names
    is_partitioned = any(
        f"/{column}=" in f"/{entry.name}" for entry in files for column in columns
    )
    options = {"basePath": source} if is_partitioned else {}
    return read_files(
        spark, table, *(escape_glob(entry.path) for entry in files), **options
    )
