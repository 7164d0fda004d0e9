"""Read and write meter exports: semicolon-delimited text with a header, as files or in a line archive table."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    ltrim,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    size,
    split,
    unhex,
    xxhash64,
)

from meterloom.operators.lookup import lookup_join
from meterloom.schema import HEADER_NAMES, SEPARATOR, SOURCE_FIELDS, TABLE_SCHEMAS
from meterloom.session import many_small_files, materialize

# The format has no quoting or escaping, and whitespace is part of the field value.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _is_data_text(text: Column) -> Column:
    return (
        text.isNotNull()
        & (ltrim(text) != "")
        & ~text.startswith(HEADER_NAMES[0] + SEPARATOR)
    )


def is_data_line() -> Column:
    """Return a predicate for archived data lines that excludes the first line, blank lines and repeated headers."""
    return (col("line_no") > 1) & _is_data_text(col("line_text"))


def concat_source_fields() -> Column:
    """Concatenate the nine source fields into one delimited line."""
    return array_join(array(*SOURCE_FIELDS), SEPARATOR, null_replacement="")


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Split the data lines of a line archive into the nine source fields by position and add ``field_count``.

    Missing and empty fields are null; fields after the ninth are ignored.
    """
    fields = {
        name: nullif(get("_fields", index), lit(""))
        for index, name in enumerate(SOURCE_FIELDS)
    }
    return (
        lines.filter(is_data_line())
        .withColumn("_fields", split("line_text", SEPARATOR))
        .withColumns({"field_count": size("_fields"), **fields})
        .drop("_fields")
    )


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of export files as the nine source fields plus the raw ``line_text``."""
    # Fields are matched by position. Using the expected header names makes Spark warn only about mismatched headers.
    schema = ", ".join(f"{name} string" for name in (*HEADER_NAMES, "_uneven"))
    df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="_uneven", **_CSV_OPTIONS
    ).toDF(*SOURCE_FIELDS, "_uneven")
    # The corrupt record column holds lines with the wrong field count; other lines are rebuilt from their fields.
    line_text = coalesce("_uneven", concat_source_fields())
    return df.select(*SOURCE_FIELDS, line_text.alias("line_text")).filter(
        _is_data_text(col("line_text"))
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read exports like ``read_export_text``, but treat a path ending in ``.parquet`` as a line archive."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_export_text(spark, path)
    lines = spark.read.schema(TABLE_SCHEMAS["export_lines"]).parquet(path)
    return split_data_lines(lines).select(*SOURCE_FIELDS, "line_text")


def file_id(file_name_col: str) -> Column:
    """Extract the numeric ID from a file name like ``42.txt``, falling back to a hash of the name."""
    numeric_id = regexp_extract(
        file_name_col, r"^(0|-?[1-9][0-9]*)\.txt\z", 1
    ).try_cast("bigint")
    return coalesce(numeric_id, xxhash64(file_name_col)).alias("file_id")


def read_numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as a line archive, stripping LF or CRLF line endings and any leading byte order mark.

    Large files are read in blocks by multiple tasks. Lines are numbered within each block, and the window that
    computes each block's line number offset runs only over per-block aggregates.
    """
    block_keys = ["file", "block_start"]
    row_id = col("serial")
    with many_small_files(spark):
        lines = materialize(
            spark.read.text(list(paths), lineSep="\n").select(
                unhex(md5("_metadata.file_path")).alias("file"),
                col("_metadata.file_block_start").alias("block_start"),
                file_id("_metadata.file_name"),
                monotonically_increasing_id().alias("serial"),
                expr(
                    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
                ),
            )
        )
    block_stats = lines.groupBy(*block_keys).agg(
        F.max(row_id).alias("last_serial"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, "lines", (last_line_no - col("last_serial")).alias("shift")
    )
    joined_df = lookup_join(
        lines, offsets, block_keys, spread_by="serial", key_rows="lines"
    )
    return joined_df.select(
        "file_id", (row_id + col("shift")).alias("line_no"), "line_text"
    )


def read_export_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read exports like ``read_export_text``, but checkpoint eagerly so that the files are scanned only once."""
    return split_data_lines(read_numbered_lines(spark, path)).select(
        *SOURCE_FIELDS, "line_text"
    )


def write_export_text(df: DataFrame, output_dir: str) -> int:
    """Overwrite the export files in ``<output_dir>/export``, each with a header, and return the data line count.

    The files are read back, and a ``RuntimeError`` is raised if the count differs from the number written.
    """
    path = f"{output_dir}/export"
    observation = Observation()
    export_df = (
        df.select(*SOURCE_FIELDS)
        .toDF(*HEADER_NAMES)
        .observe(observation, count("*").alias("lines"))
    )
    export_df.write.csv(path, mode="overwrite", emptyValue="", **_CSV_OPTIONS)
    read_count = read_export_text(df.sparkSession, path).count()
    if read_count != observation.get["lines"]:
        raise RuntimeError(
            f"Wrote {observation.get['lines']} lines to {path} but read back {read_count}."
        )
    return read_count
