"""Ingestion and export queries: export files, corrections and incremental refreshes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterloom.jobs import corrections, daily_voltage, ingest
from meterloom.operators import export_lines, feeds
from meterloom.session import materialize, resolve_output_dir
from meterloom.sources.exports import concat_source_fields, write_export_text
from meterloom.sources.tables import (
    meter_readings,
    read_table,
    replace_table,
    table_path,
)

log = logging.getLogger(__name__)


def check_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file and return its status: ok, unannounced, missing, invalid header or empty."""
    files = read_table(spark, data_dir, "export_files")
    lines = read_table(spark, data_dir, "export_lines")
    file_statuses = materialize(export_lines.validate_files(files, lines))
    status_counts = dict(file_statuses.groupBy("status").count().collect())
    missing_count = status_counts.get("missing", 0)
    empty_count = status_counts.get("empty", 0)
    if missing_count or empty_count:
        log.error(
            "%d export files are missing and %d are empty.", missing_count, empty_count
        )
    return file_statuses


def repeated_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that duplicate another file's content, causing the jobs to double-count their readings."""
    return export_lines.find_duplicate_files(
        read_table(spark, data_dir, "export_lines")
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's schema, showing where missing-value markers turn numeric columns into strings."""
    return export_lines.infer_schemas(read_table(spark, data_dir, "export_lines"))


def ingest_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export files into a typed table once, quarantining rejected lines."""
    files = read_table(spark, data_dir, "export_files")
    lines = read_table(spark, data_dir, "export_lines")
    loaded = ingest.load_lines(lines, files, resolve_output_dir(spark, output_dir))
    return loaded.select(
        "file_id", "line_no", "meter_id", "reject_reason", *export_lines.TYPED_COLUMNS
    )


def export_readings_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivered readings as export files, so that the file-based jobs can read them."""
    fields = export_lines.format_export_fields(meter_readings(spark, data_dir))
    write_export_text(fields, resolve_output_dir(spark, output_dir))
    return fields.select("reading_id", concat_source_fields().alias("line_text"))


def consolidate_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the online and file feeds into one stored history per meter, flagging where files fill gaps or conflict."""
    files = read_table(spark, data_dir, "export_files")
    lines = read_table(spark, data_dir, "export_lines")
    history = feeds.merge_feeds(meter_readings(spark, data_dir), files, lines)
    return replace_table(
        history, resolve_output_dir(spark, output_dir), "reading_history"
    )


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one current reading per meter and timestamp, and merge the corrections into that table."""
    source_paths = table_path(data_dir, "meter_readings"), table_path(
        data_dir, "reading_corrections"
    )
    return corrections.merge_new_files(
        spark, *source_paths, resolve_output_dir(spark, output_dir)
    )


def restate_daily_voltage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the fleet's daily voltage for the days affected by corrections, with before and after values."""
    readings = meter_readings(spark, data_dir)
    table = corrections.daily_report_table(spark, resolve_output_dir(spark, output_dir))
    return corrections.restate_daily_report(
        table, readings, read_table(spark, data_dir, "reading_corrections")
    )


def refresh_daily_voltage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh each meter's stored daily voltage, processing batches in arrival order."""
    return daily_voltage.catch_up(
        spark,
        table_path(data_dir, "meter_readings"),
        resolve_output_dir(spark, output_dir),
    )
