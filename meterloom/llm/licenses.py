"""Licence detection using the Dice coefficient of word bigrams and only built-in Spark functions.

A licence is rarely the whole document, so templates are compared with *passages*. The text is split into *units* at
line and sentence boundaries. A unit is flagged as *legal* if enough of its bigrams occur in the templates. Candidate
passages are each legal unit, each run of consecutive legal units, and the full text if it contains a legal unit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from meterloom.llm.documents import text_key, unwrap_documents, wrap_documents
from meterloom.llm.license_templates import TEMPLATES

MAX_TEMPLATE_CHARACTERS = 4_000_000

# Spelling variants mapped to their canonical form.
_SPELLINGS = {"licence": "license", "https": "http", " & ": " and "}
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column: an array of (license, dice, shared_bigrams) structs, longest match first.

    ``templates`` holds (licence name, text) pairs. Each passage is matched to the template with the highest Dice
    coefficient over distinct word bigrams, provided it is at least ``min_dice``; ties are broken alphabetically by
    name. Matching ignores case, punctuation, comment markers and line breaks. A size filter skips templates that
    cannot reach ``min_dice`` for a passage. Each licence is listed once, with its longest match.

    All input rows are preserved, and duplicate rows get identical results. Null or empty text yields an empty array,
    and long text is not truncated. An existing ``licenses`` column is overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates go to every executor, and must have 1 to {MAX_TEMPLATE_CHARACTERS} characters."
        )
    # Two sets can reach min_dice only if the smaller is at least this fraction of the size of the larger.
    min_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
    templates_df = _template_bigrams(docs.sparkSession, templates)
    template_size = size("template_bigrams")
    size_range = sequence(
        ceil(template_size * min_ratio).cast("int"),
        floor(template_size / min_ratio).cast("int"),
    )
    candidate_sizes = templates_df.select("template", explode(size_range).alias("size"))

    vocabulary = {
        bigram for row in templates_df.collect() for bigram in row.template_bigrams
    }
    passages = _extract_passages(docs, sorted(vocabulary), min(0.5, min_ratio))
    pairs = passages.join(broadcast(candidate_sizes), "size").join(
        broadcast(templates_df), "template"
    )
    overlap = size(array_intersect("bigrams", "template_bigrams"))
    match = struct(
        "license",
        (2 * overlap / (col("size") + template_size)).alias("dice"),
        overlap.alias("shared_bigrams"),
    )
    matches = pairs.select("key", "passage", match.alias("match")).filter(
        col("match.dice") >= min_dice
    )

    dice_order = struct(
        -col("match.dice"), "match.license", -col("match.shared_bigrams")
    )
    overlap_order = struct(-col("match.shared_bigrams"), -col("match.dice"), "match")
    best_per_passage = matches.groupBy("key", "passage").agg(
        min_by("match", dice_order).alias("match")
    )
    best_per_license = best_per_passage.groupBy("key", "match.license").agg(
        F.min(overlap_order).alias("best")
    )
    licenses = best_per_license.groupBy("key").agg(
        sort_array(collect_list("best"))["match"].alias("licenses")
    )
    return unwrap_documents(
        wrap_documents(docs, text_key()).join(licenses, "key", "left"),
        licenses=coalesce("licenses", array()),
    )


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _join_words(words: Column) -> Column:
    return array_join(words, " ")


def _bigrams_sql(words: str) -> str:
    """Return a SQL expression for the bigrams of the ``words`` array, preserving order and duplicates."""
    return f"transform(slice({words}, 2, size({words})), (word, place) -> concat({words}[place], ' ', word))"


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = (lit(list(column)) for column in zip(*templates))
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )
    words = _extract_words(_normalise_text(col("text"))).alias("words")
    tokenized = templates_df.select(
        "template", names[col("template")].alias("license"), words
    ).filter(size("words") > 1)
    return tokenized.select(
        "template",
        "license",
        array_distinct(expr(_bigrams_sql("words"))).alias("template_bigrams"),
    )


def _extract_passages(
    docs: DataFrame, vocabulary: Sequence[str], min_match_ratio: float
) -> DataFrame:
    """Return candidate passages with their ``key``, ``passage`` index, distinct ``bigrams`` and count (``size``)."""
    units = transform(
        split(_normalise_text(col("text")), r"[.!?]\s|\n"), _extract_words
    )
    df = docs.select(
        text_key(), F.filter(units, lambda words: size(words) > 0).alias("units")
    )

    # Bigrams contain only letters, digits and a space, so they need no escaping. Spark converts the list to a hash set.
    vocabulary_sql = ", ".join(f"'{bigram}'" for bigram in ["", *vocabulary])
    match_count_sql = (
        f"size(filter({_bigrams_sql('unit')}, bigram -> bigram IN ({vocabulary_sql})))"
    )
    legal_flags = expr(
        f"transform(units, unit -> {match_count_sql} >= greatest(1, {min_match_ratio}D * (size(unit) - 1)))"
    )
    df = df.withColumn("legal", legal_flags)

    def to_text_or_delimiter(unit: Column, index: Column) -> Column:
        # A run continues across single-word units, such as list markers, and one modified unit between legal units.
        has_legal_neighbours = get("legal", index - 1) & get("legal", index + 1)
        return when(
            get("legal", index) | (size(unit) == 1) | has_legal_neighbours,
            _join_words(unit),
        ).otherwise("|")

    runs = split(_join_words(transform("units", to_text_or_delimiter)), r" ?\|[| ]*")
    legal_units = transform(
        F.filter("units", lambda _, index: get("legal", index)), _join_words
    )
    passages = transform(
        array_distinct(concat(legal_units, runs, array(_join_words(flatten("units"))))),
        _extract_words,
    )
    df = df.select(
        "key",
        posexplode(when(array_contains("legal", True), passages)).alias(
            "passage", "words"
        ),
    )
    df = df.select(
        "key", "passage", array_distinct(expr(_bigrams_sql("words"))).alias("bigrams")
    )
    return df.withColumn("size", size("bigrams"))
