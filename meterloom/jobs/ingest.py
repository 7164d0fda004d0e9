"""Exactly-once ingestion of export lines: valid readings go to a typed table and rejected lines to quarantine.

Both are partitions of one table, ``outcome=accepted`` and ``outcome=quarantined``, so they are written in a single
pass and a single commit. Announcements may arrive weeks after their files, so lines from unannounced files are
staged in a separate pending table and reclassified on every load.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from meterloom.operators.export_lines import classify_lines
from meterloom.schema import TABLE_SCHEMAS
from meterloom.sources.exports import is_data_line
from meterloom.sources.files import HadoopFileSystem
from meterloom.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["file_id", "line_no"]
_PENDING_SCHEMA = f"{TABLE_SCHEMAS['export_lines']}, reject_reason string"


def with_outcome(classified_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` column to classified lines, keeping the raw text only for quarantined lines."""
    is_rejected = isnotnull("reject_reason")
    return classified_df.withColumns(
        {
            "line_text": when(is_rejected, col("line_text")),
            "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )


def load_lines(
    lines: DataFrame, announcements: DataFrame, output_dir: str
) -> DataFrame:
    """Append new data lines to ``output_dir`` and return all stored lines, including pending ones.

    Lines are keyed by file id and line number, so loading is idempotent and the next run completes a truncated
    file or an interrupted load. A pending line is loaded once its file appears in ``announcements``, even if
    the line is no longer in ``lines``.
    """
    spark = lines.sparkSession
    path = f"{output_dir}/lines"
    pending_table = SnapshotTable(
        spark, f"{output_dir}/unannounced_lines", _PENDING_SCHEMA, _KEY_COLUMNS
    )
    pending_df = pending_table.read().drop("reject_reason")
    candidate_df = (
        lines.filter(is_data_line())
        .join(pending_df, _KEY_COLUMNS, "left_anti")
        .select(*pending_df.columns)
        .union(pending_df)
    )
    min_file_id, max_file_id = candidate_df.agg(
        F.min("file_id"), F.max("file_id")
    ).first()

    def read_loaded_keys() -> DataFrame:
        """Read the loaded keys in the candidate file id range, so the scan can skip the rest of the table."""
        keys = spark.read.schema("file_id bigint, line_no bigint").parquet(path)
        return keys.filter(col("file_id").between(min_file_id, max_file_id))

    existing_count = 0
    is_first_load = not HadoopFileSystem(spark).exists(path)
    if not is_first_load:
        candidate_df = candidate_df.join(read_loaded_keys(), _KEY_COLUMNS, "left_anti")
        existing_count = read_loaded_keys().count()
    classified_df = with_outcome(classify_lines(candidate_df, announcements))
    is_announced = isnotnull("meter_id")
    expected_count, unannounced_count = classified_df.agg(
        count_if(is_announced), count_if(~is_announced)
    ).first()
    if expected_count or is_first_load:
        classified_df.filter(is_announced).write.mode("append").partitionBy(
            "outcome"
        ).parquet(path)
    if (
        inserted_count := read_loaded_keys().count() - existing_count
    ) != expected_count:
        raise RuntimeError(
            f"{expected_count} data lines were due, but {inserted_count} were accepted or quarantined in {path}."
        )
    # Remove lines from the pending table only after they are written, so a failure in between loses no data.
    if inserted_count or unannounced_count != pending_df.count():
        pending_table.replace(
            classified_df.filter(~is_announced).select(
                *pending_df.columns, "reject_reason"
            )
        )
    log.info(
        "Loaded %d new lines into %s; %d wait for an announcement.",
        inserted_count,
        path,
        unannounced_count,
    )
    loaded_df = spark.read.schema(classified_df.schema).parquet(path)
    return loaded_df.unionByName(
        with_outcome(pending_table.read()), allowMissingColumns=True
    )
