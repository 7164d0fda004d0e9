"""Parquet table I/O. Reads use explicit schemas to avoid the cost of schema inference."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterloom.schema import TABLE_SCHEMAS
from meterloom.session import create_small_dataframe
from meterloom.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_files(spark, table, table_path(data_dir, table))


def read_files(
    spark: SparkSession, table: str, *paths: str, **options: object
) -> DataFrame:
    """Read Parquet files with the schema of input table ``table``. The result is empty if no paths are given."""
    return _read_declared_columns(spark, TABLE_SCHEMAS[table], *paths, **options)


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings that meters delivered online from ``data_dir``."""
    return read_table(spark, data_dir, "meter_readings")


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a meter readings table from an arbitrary path."""
    return read_files(spark, "meter_readings", path)


def open_source(
    spark: SparkSession, path: str, reader: Callable[[SparkSession, str], DataFrame]
) -> DataFrame | None:
    """Read a job's source, or log an error and return None if it is missing or has no rows."""
    if not HadoopFileSystem(spark).exists(path):
        log.error("The source %s is missing; nothing is written.", path)
        return None
    df = reader(spark, path)
    if df.isEmpty():
        log.error("The source %s is empty; nothing is written.", path)
        return None
    return df


def replace_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>`` with ``df`` and read it back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Idempotently append a batch as its own partition of the table at ``path`` and read that partition back."""
    spark = df.sparkSession
    batch_dir = f"{path}/batch={batch_id}"
    fs = HadoopFileSystem(spark)
    if not fs.exists(batch_dir):
        with fs.staging(batch_dir) as staging_dir:
            df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/rows")
            fs.rename(f"{staging_dir}/rows", batch_dir, replace=False)
    return spark.read.schema(df.schema).parquet(batch_dir)


def read_appended_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of an append-only table, or return an empty DataFrame if it does not exist yet."""
    return _read_declared_columns(
        spark, schema, *filter(HadoopFileSystem(spark).exists, [path])
    )


def _read_declared_columns(
    spark: SparkSession, schema: str, *paths: str, **options: object
) -> DataFrame:
    """Read only the ``schema`` columns, dropping any extra columns added by partition discovery."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*StructType.fromDDL(schema).names)
    )
