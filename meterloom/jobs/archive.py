"""Incrementally load export files from a landing directory into the line archive used for validation and ingestion."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterloom.schema import TABLE_SCHEMAS
from meterloom.session import many_small_files
from meterloom.sources.deliveries import escape_glob, list_files
from meterloom.sources.exports import file_id, read_numbered_lines
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.tables import append_batch, read_appended_table

log = logging.getLogger(__name__)


def read(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived lines with the ``export_lines`` schema. The result is empty before the first run."""
    return read_appended_table(spark, archive, TABLE_SCHEMAS["export_lines"])


def run(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Append the files in ``source`` whose ids are not yet archived, regardless of date, and return the archive.

    Source files must land atomically. Each run commits with a single rename, so an interruption never leaves a file
    partially archived. If the source is missing, log an error and write nothing.
    """
    fs = HadoopFileSystem(spark)
    if not fs.exists(source):
        log.error("The source %s is missing; nothing is written.", source)
        return read(spark, archive)
    source_files = list_files(spark, source, recursive=False).selectExpr(
        "path", "substring_index(path, '/', -1) AS name"
    )
    archived_ids = read(spark, archive).select("file_id").distinct()
    new_files = source_files.select("path", file_id("name")).join(
        archived_ids, "file_id", "left_anti"
    )
    with many_small_files(spark):
        paths = [escape_glob(row.path) for row in new_files.collect()]
    if paths:
        last_batch_id = max(
            (int(name.removeprefix("batch=")) for name in fs.names(archive)), default=0
        )
        append_batch(read_numbered_lines(spark, *paths), archive, last_batch_id + 1)
    log.info("Archived %d new files in %s.", len(paths), archive)
    return read(spark, archive)
