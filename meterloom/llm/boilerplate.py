"""Remove boilerplate lines shared by many sites, such as menus, cookie notices and footers.

Detection uses a line's distinct site count, not its frequency: a line repeated on one site is content. Text is split
on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs and carriage returns.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from meterloom.llm.documents import text_key, unwrap_documents, wrap_documents
from meterloom.operators.lookup import lookup_join
from meterloom.session import materialize

MIN_SITES = 5

# An estimate is trusted if it is more than this many standard errors from the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites and add an ``n_removed`` count.

    A HyperLogLog sketch of ``2 ** sketch_bits`` registers estimates each line's distinct site count. Lines whose
    estimate is near the threshold are counted exactly. With ``keep_first``, a line is kept in the document with the
    smallest id that contains it, so widely syndicated text is not lost entirely.

    Every input row is returned, with its remaining lines unchanged and in order. Blank lines are always kept, null
    text stays null, and all-boilerplate text becomes empty. Null counts as one site. Duplicate rows get identical
    results and do not raise the site count, and a row with a null id never counts as the first occurrence. An existing
    ``n_removed`` column is overwritten.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be shared.")
    hashed = docs.select(
        text_key(),
        xxhash64(site).alias("site"),
        transform(_split_lines("text"), _hash_line).alias("lines"),
    )
    lines = materialize(hashed).select(
        "key", "site", posexplode("lines").alias("place", "line")
    )
    lines = lines.filter(col("line").isNotNull())

    matches = lookup_join(
        lines,
        _find_boilerplate_lines(lines, min_sites, sketch_bits),
        ["line"],
        spread_by="key",
        how="inner",
    )
    if keep_first:
        matches = matches.filter(
            col("key.doc_id").isNull() | (col("key.doc_id") != col("first"))
        )
    removed_positions = matches.groupBy("key").agg(collect_set("place").alias("places"))

    joined_df = wrap_documents(docs, text_key()).join(removed_positions, "key", "left")
    joined_df = joined_df.withColumn(
        "lines", when(col("places").isNotNull(), _split_lines("row.text"))
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "places")
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: col("lines")[pos]), "\n"
    )
    return unwrap_documents(
        joined_df,
        text=when(col("places").isNull(), col("row.text")).otherwise(cleaned_text),
        n_removed=coalesce(array_size("places"), lit(0)),
    )


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its smallest document id as ``first``.

    Each task builds partial sketches that the aggregation merges, so even a very common line shuffles only one
    small row per task.
    """
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    line_stats = lines.groupBy("line").agg(
        estimate, F.min("key.doc_id").alias("first"), count("*").alias("rows")
    )
    candidates = materialize(
        line_stats.filter(col("sites") >= min_sites - margin).filter(
            col("rows") >= min_sites
        )
    )

    is_certain = col("sites") > min_sites + margin
    borderline = lookup_join(
        lines,
        candidates.filter(~is_certain),
        ["line"],
        spread_by="key",
        how="inner",
        key_rows="rows",
    )
    exact_counts = borderline.groupBy("line", "first").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return (
        candidates.filter(is_certain)
        .select("line", "first")
        .union(confirmed.select("line", "first"))
    )
