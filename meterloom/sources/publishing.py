"""Read and write published results: CSV directories, single CSV files and the metric report."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from meterloom.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# Group keys are published exactly as the meter wrote them: whitespace is preserved and quotes are escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replace_csv_folder(frame: DataFrame, folder: str, name: str) -> None:
    """Overwrite the CSV directory ``<folder>/<name>``, using one task per partition of ``frame``."""
    frame.write.csv(f"{folder}/{name}", mode="overwrite", **_CSV_OPTIONS)


def replace_csv_file(frame: DataFrame, path: str, *, is_ordered: bool = False) -> None:
    """Write a report or sample as a single CSV file with a header.

    An executor writes the file to a staging directory and it is then renamed into place, so the existing
    file remains until the new one is complete. Rows are sorted to keep the order deterministic across retries.
    Set ``is_ordered`` for a materialized, already sorted DataFrame to skip the shuffle and sort.
    """
    fs = HadoopFileSystem(frame.sparkSession)
    output_df = (
        frame.coalesce(1)
        if is_ordered
        else frame.repartition(1).sortWithinPartitions(*frame.columns)
    )
    with fs.staging(path) as staging_dir:
        output_df.write.csv(staging_dir, mode="append", **_CSV_OPTIONS)
        (part_file,) = fs.names(staging_dir)
        fs.rename(f"{staging_dir}/{part_file}", path, replace=True)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a published CSV file or directory."""
    return spark.read.csv(path, schema=schema, multiLine=True, **_CSV_OPTIONS)


def replace_metric_report(
    spark: SparkSession, path: str, metrics: Iterable[tuple]
) -> None:
    """Log and write one line for each ``(model, rmse, mae, r2)``."""
    lines = [
        f"{model} - RMSE: {rmse}, MAE: {mae}, R2: {r2}"
        for model, rmse, mae, r2 in metrics
    ]
    for line in lines:
        log.info(line)
    HadoopFileSystem(spark).write_text(path, "".join(f"{line}\n" for line in lines))


def read_metric_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a metric report into the columns ``model``, ``rmse``, ``mae`` and ``r2``."""
    pattern = "^(.*) - RMSE: (.*), MAE: (.*), R2: (.*)$"
    metric_cols = (
        regexp_extract("value", pattern, group).try_cast("double").alias(name)
        for group, name in enumerate(("rmse", "mae", "r2"), start=2)
    )
    return spark.read.text(path).select(
        regexp_extract("value", pattern, 1).alias("model"), *metric_cols
    )
