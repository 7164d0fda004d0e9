"""Validate, parse and format the lines of meter export files.

Lines are processed independently and then aggregated, so one very large file costs no more than
many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from meterloom.functions.parsing import is_number, to_day, to_moment, to_number
from meterloom.operators.cleaning import parse
from meterloom.operators.lookup import lookup_join
from meterloom.schema import HEADER, MEASURES, MISSING_MARKER, SEPARATOR, SOURCE_FIELDS
from meterloom.session import materialize
from meterloom.sources.exports import is_data_line, split_data_lines

TYPED_COLUMNS = ("reading_ts", *MEASURES)


def _header_line() -> Column:
    """Return a file's first line with the byte order mark removed, or null for any other line."""
    return when(col("line_no") == 1, regexp_replace("line_text", "^\ufeff", ""))


def _announced_meters(files_df: DataFrame) -> DataFrame:
    return files_df.select("file_id", "meter_id").distinct()


def validate_files(files_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the status and the data and malformed line counts of every announced or received file."""
    is_malformed = size(split("line_text", SEPARATOR)) != len(SOURCE_FIELDS)
    file_stats_df = lines.groupBy("file_id").agg(
        bool_or(_header_line().eqNullSafe(HEADER)).alias("has_header"),
        count_if(is_data_line()).alias("data_lines"),
        count_if(is_data_line() & is_malformed).alias("malformed_lines"),
    )
    status = (
        when(isnull("meter_id"), "unannounced")
        .when(isnull("data_lines"), "missing")
        .when(~col("has_header"), "bad_header")
        .when(col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        _announced_meters(files_df)
        .join(file_stats_df, "file_id", "full")
        .select(
            "file_id",
            "meter_id",
            status.alias("status"),
            "data_lines",
            "malformed_lines",
        )
        .fillna(0, ["data_lines", "malformed_lines"])
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with duplicate data lines, mapping each to ``original_file_id``, the smallest id with that content.

    Files are compared by a 128-bit XOR of line hashes, which avoids shuffling a whole file to one partition.
    """
    key_cols = ["data_lines", "hash_1", "hash_2"]
    hashes = (
        bit_xor(xxhash64(lit(name), "line_no", "line_text")).alias(name)
        for name in key_cols[1:]
    )
    hash_df = materialize(
        lines.filter(is_data_line())
        .groupBy("file_id")
        .agg(count("*").alias("data_lines"), *hashes)
    )
    groups_df = hash_df.groupBy(*key_cols).agg(
        F.min("file_id").alias("original_file_id"), count("*").alias("files")
    )
    duplicate_groups_df = groups_df.filter(col("files") > 1)
    return (
        lookup_join(
            hash_df,
            duplicate_groups_df,
            key_cols,
            spread_by="file_id",
            how="inner",
            key_rows="files",
        )
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "original_file_id", "data_lines")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: column names from the header, and the narrowest type that fits each column."""
    text = col("text")
    is_header = col("line_no") == 1
    is_value = ~is_header & (text != "")
    fields = posexplode(split(coalesce(_header_line(), "line_text"), SEPARATOR)).alias(
        "place", "text"
    )
    grouped_fields = (
        lines.filter(is_header | is_data_line())
        .select("file_id", "line_no", fields)
        .groupBy("file_id", (col("place") + 1).alias("field_no"))
    )
    field_stats_df = grouped_fields.agg(
        count_if(is_value).alias("value_count"),
        count_if(is_value & ~is_number("text")).alias("text_count"),
        bool_or(
            is_value & (text.contains(".") | text.contains("e") | text.contains("E"))
        ).alias("fractional"),
    )
    # Join the column names afterwards: aggregating a string would force a sort-based aggregation of all fields.
    column_names_df = (
        lines.filter(is_header)
        .select("file_id", fields)
        .select(
            "file_id", (col("place") + 1).alias("field_no"), text.alias("column_name")
        )
    )
    inferred_type = (
        when((col("value_count") == 0) | (col("text_count") > 0), "string")
        .when(col("fractional"), "double")
        .otherwise("integer")
    )
    return column_names_df.join(field_stats_df, ["file_id", "field_no"]).select(
        *column_names_df.columns,
        inferred_type.alias("inferred_type"),
        "value_count",
        "text_count"
    )


def classify_lines(lines: DataFrame, files_df: DataFrame | None = None) -> DataFrame:
    """Return every data line with either its parsed timestamp and measures, or a ``reject_reason``.

    If announcements are provided in ``files_df``, add ``meter_id`` to each line and reject lines from
    unannounced files. A missing measure does not cause a line to be rejected.
    """
    is_unannounced = lit(False)
    if files_df is not None:
        lines = lookup_join(
            lines, _announced_meters(files_df), ["file_id"], spread_by="line_no"
        )
        is_unannounced = isnull("meter_id")
    reason = (
        when(is_unannounced, "unannounced_file")
        .when(col("field_count") != len(SOURCE_FIELDS), "field_count")
        .when(isnull("reading_ts") & to_day().isNull(), "bad_date")
        .when(isnull("reading_ts"), "bad_time")
    )
    flagged_df = (
        split_data_lines(lines)
        .withColumn("reading_ts", to_moment())
        .withColumn("reject_reason", reason)
    )
    masked_df = flagged_df.withColumns(
        {name: when(isnull("reject_reason"), col(name)) for name in TYPED_COLUMNS}
    )
    return parse(
        masked_df, *lines.columns, "reject_reason", "reading_ts", optional=MEASURES
    )


def format_export_fields(readings_df: DataFrame) -> DataFrame:
    """Format every reading with a valid timestamp as the nine fields of an export file.

    Numbers keep their original digits. A missing measure becomes ``MISSING_MARKER``, or is empty in the last field.
    """

    def format_measure(measure: str) -> Column:
        placeholder = "" if measure == SOURCE_FIELDS[-1] else MISSING_MARKER
        return (
            when(to_number(measure).isNull(), placeholder)
            .otherwise(trim(measure))
            .alias(measure)
        )

    unpadded_date = regexp_replace("reading_date", r"\b0(?=[0-9]/)", "")
    return readings_df.filter(to_moment().isNotNull()).select(
        "reading_id",
        unpadded_date.alias("reading_date"),
        "reading_time",
        *map(format_measure, MEASURES)
    )
