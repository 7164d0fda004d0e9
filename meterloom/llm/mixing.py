"""Weighted source mixing using capped water-filling, with full epochs and a seeded sample for the partial epoch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    md5,
    regexp_count,
    try_divide,
    unhex,
    when,
)

from meterloom.functions.draws import SEED, uniform
from meterloom.llm.documents import unwrap_documents, wrap_documents
from meterloom.llm.ordering import with_row_index, with_exclusive_running_sum
from meterloom.operators.lookup import lookup_join
from meterloom.session import materialize, create_small_dataframe

# Either a mapping of source name to weight (unlisted sources default to 0), or a sequence of weights assigned
# cyclically to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``repeats``.

    Sizes are counts of words delimited by ASCII whitespace. A budget of ``share`` times the total word count is
    allocated to the sources by weight. Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed by weight to the other sources, up to their caps. A source is repeated for as many full epochs as
    fit its target. Its documents are then sampled without replacement, in an order determined by ``seed``, until the
    total is within half a document of the target.

    Null text has size 0, and a null source is treated as a regular source. Rows with the same id get the same repeat
    count, and rows with a null id are sampled by their text. Other columns are ignored. Empty input yields no rows.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    quotas = _compute_quotas(doc_sizes, weights, share, max_epochs)
    docs_with_quotas = lookup_join(
        doc_sizes, quotas, ["source_key"], spread_by="draw", key_rows="documents"
    )
    return docs_with_quotas.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _repeat_count().alias("repeats"),
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED
) -> DataFrame:
    """Repeat each document the number of times given by ``plan_mix``, leaving its columns unchanged.

    The repeat count depends only on the source quota and the document's sampling key, so text is not shuffled unless
    the quota table is too large to broadcast.
    """
    quotas = _compute_quotas(
        _compute_document_sizes(docs, seed), weights, share, max_epochs
    )
    wrapped_docs = wrap_documents(docs, _source_key(), _sampling_key(seed))
    docs_with_quotas = lookup_join(
        wrapped_docs, quotas, ["source_key"], spread_by="draw", key_rows="documents"
    )
    return unwrap_documents(
        docs_with_quotas.select("row", explode(array_repeat(lit(0), _repeat_count())))
    )


def solve_water_filling(sources: DataFrame, share: float, max_epochs: int) -> float:
    """Return the water level: the words allocated per unit of ``weight`` to sources below their cap.

    Each iteration caps the sources that reach their limit at the current level and redistributes the remaining
    budget, until no additional source is capped.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= level * weight
        totals = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *totals
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return level
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _source_key() -> Column:
    """Return a fixed-width join key that is non-null even when ``source`` is null."""
    return unhex(md5(coalesce(concat(lit("="), col("source")), lit("")))).alias(
        "source_key"
    )


def _sampling_key(seed: int) -> Column:
    return uniform(
        lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))
    ).alias("draw")


def _repeat_count() -> Column:
    return (col("whole") + when(col("draw") <= col("last_draw"), 1).otherwise(0)).cast(
        "int"
    )


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    return materialize(
        docs.select(
            "doc_id",
            "source",
            _source_key(),
            word_count.alias("size"),
            _sampling_key(seed),
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, full epoch count (``whole``) and partial-epoch cutoff (``last_draw``)."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_epochs < 1
        or max_epochs % 1
    ):
        raise ValueError(
            "Give weights and a share that are not negative, and a whole max_epochs from 1 on."
        )
    totals = F.sum("size").alias("source_size"), count("*").alias("documents")
    sources = materialize(
        _with_weights(doc_sizes.groupBy("source_key", "source").agg(*totals), weights)
    )
    source_size = col("source_size")
    target = least(
        (max_epochs * source_size).cast("double"),
        solve_water_filling(sources, share, max_epochs) * col("weight"),
    )
    full_epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    targets = sources.select(
        "source_key",
        "source_size",
        "documents",
        target.alias("target"),
        full_epochs.alias("whole"),
    )

    sizes_by_draw = doc_sizes.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size")
    )
    running_totals = with_exclusive_running_sum(
        sizes_by_draw, "source_key", col("size"), "before"
    )
    running_totals = lookup_join(
        running_totals, targets, ["source_key"], spread_by="draw", key_rows="documents"
    )
    sampled = running_totals.filter(
        col("whole") * source_size + col("before") + col("size") / 2 < col("target")
    )
    return targets.join(
        sampled.groupBy("source_key").agg(F.max("draw").alias("last_draw")),
        "source_key",
        "left",
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_key(), "weight"), "source_key", "left"
        ).fillna(0.0, "weight")
    weight_array = lit([float(weight) for weight in weights])
    indexed_sources = with_row_index(sources, col("source").asc_nulls_last(), "place")
    return indexed_sources.withColumn(
        "weight", weight_array[col("place") % len(weights)]
    )
