"""Near-duplicate detection using SuperMinHash LSH candidates, exact Jaccard verification and union-find clustering.

No step materializes all pairs in a bucket, since one bucket may hold a large fraction of the corpus.

1. Collapse documents with identical shingle sets into one *node*, identified by their smallest id.
2. In each bucket with multiple nodes, compare every member with one *pivot*. This resolves a typical cluster of
   duplicates in linear time.
3. In buckets not yet known to be connected, prune members with too many unique shingles to reach the threshold.
   This resolves pages that only share long boilerplate, also in linear time.
4. Partition the remaining nodes into blocks of bounded size. Each task compares all pairs across two blocks and returns
   only a spanning forest. Every pair that shares a bucket is therefore compared, pruned or already connected.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from meterloom.functions.draws import random_bucket
from meterloom.llm import superminhash
from meterloom.llm.batches import (
    sizes_to_offsets,
    split_batches,
    configure_arrow_batch_size,
)
from meterloom.llm.components import FOREST_SCHEMA, connected_components, union_find
from meterloom.llm.documents import unwrap_documents, wrap_documents
from meterloom.operators.lookup import lookup_join
from meterloom.session import materialize

BLOCK_NODES = 512
BLOCK_SHINGLES = 512 * BLOCK_NODES

_SHINGLES_PER_PRODUCT = 4096


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-5
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. There are no false positives. ``miss_rate`` is the probability that a pair exactly at the
    threshold shares no band; more similar pairs are missed far less often. Words are split on ASCII whitespace, and
    only A to Z are lowercased.

    Text shorter than ``shingle_words`` forms one shingle, and long text is not truncated. Text that is null or has no
    words is never linked. Rows with a null id are never linked and are kept, with a null component. Duplicate rows get
    identical results, and an id with multiple texts can be linked through any of them. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 100."
        )
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    hash_batches = partial(
        _compute_band_keys,
        shingle_words,
        superminhash.choose_rows_per_band(min_percent / 100, miss_rate),
    )
    hashed_docs = materialize(
        texts.mapInArrow(
            hash_batches,
            "doc_id long, n_shingles long, fingerprint binary, bands array<long>",
        )
    )
    by_fingerprint = hashed_docs.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint", "n_shingles"
    )
    nodes = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("node"), first("bands").alias("bands"))
    )

    members = _bucket_members(nodes)
    shingle_sets = _compute_shingle_sets(texts, members, shingle_words)
    pivot_edges = _link_to_pivots(members, shingle_sets, min_percent)
    edges = pivot_edges.select("node", col("pivot.node").alias("root"))
    unresolved = _prune_by_similarity_bound(
        _find_unresolved_members(members, pivot_edges), shingle_sets, min_percent
    )
    if not unresolved.filter("is_stray").isEmpty():
        edges = edges.union(
            _links_between_blocks(unresolved, shingle_sets, min_percent)
        )

    nodes_with_roots = nodes.join(connected_components(edges), "node", "left")
    roots = materialize(
        nodes_with_roots.select("fingerprint", coalesce("root", "node").alias("root"))
    )
    component_id = coalesce("root", "doc_id")
    return hashed_docs.join(roots, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, leaving its columns unchanged.

    Rows with a null id or no words are always kept. Other rows are also deduplicated by id and text.
    """
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, min_percent=min_percent
    )
    by_id = groups.filter(col("n_shingles") > 0).groupBy("doc_id")
    keep_flags = by_id.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    duplicate_ids = materialize(
        keep_flags.filter(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    wrapped_docs = wrap_documents(
        docs,
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    flagged_docs = lookup_join(
        wrapped_docs, duplicate_ids, ["doc_id"], spread_by="text_hash"
    )
    deduplicated = flagged_docs.filter(col("kept").isNull())
    if not duplicate_ids.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter("kept").dropDuplicates(["doc_id", "text_hash"])
        )
    return unwrap_documents(deduplicated)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, n_shingles, standing, pivot`` for buckets with more than one node.

    ``standing`` ranks a node by the total size of its buckets, and ``pivot`` is the maximum ``standing`` in a bucket.
    The original text therefore tends to be chosen as the pivot for all of its copies.
    """
    memberships = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    bucket_sizes = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    candidates = lookup_join(
        memberships,
        bucket_sizes,
        ["bucket"],
        spread_by="node",
        how="inner",
        key_rows="size",
    )
    pivot_priority = struct(
        F.sum("size").over(Window.partitionBy("node")).alias("company"), "node"
    )
    ranked = materialize(
        candidates.select(
            "bucket", "node", "n_shingles", pivot_priority.alias("standing")
        )
    )
    pivots = materialize(ranked.groupBy("bucket").agg(F.max("standing").alias("pivot")))
    return materialize(ranked.join(pivots, "bucket"))


def _compute_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``node, shingles`` for bucket members. Recomputing these is cheaper than storing every document's set."""
    member_ids = members.select(col("node").alias("doc_id")).distinct()
    member_texts = lookup_join(
        texts, member_ids, ["doc_id"], spread_by="text", how="inner"
    ).distinct()
    return materialize(
        member_texts.mapInArrow(
            partial(_shingle_batches, shingle_words), "node long, shingles array<long>"
        )
    )


def _link_to_pivots(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return a ``node, pivot`` edge for each member and bucket pivot that meet the similarity threshold."""
    pairs = (
        members.select("node", "pivot", col("pivot.node").alias("other"))
        .filter("node != other")
        .distinct()
    )
    pair_shingles = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("other_shingles")
    return materialize(
        pair_shingles.filter(_is_similar(overlap, size_sum, min_percent)).select(
            "node", "pivot"
        )
    )


def _find_unresolved_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    A cluster (``family``) contains the nodes with the same highest-ranked linked pivot. ``is_stray`` flags members
    outside the bucket's largest cluster; only pairs that include such a member still need to be checked.
    """
    clusters = pivot_edges.groupBy("node").agg(F.max("pivot").alias("family"))
    cluster_id = coalesce("family.node", "node").alias("family")
    clustered = materialize(
        members.join(clusters, "node", "left").select(
            "bucket", "node", "n_shingles", "pivot", cluster_id
        )
    )
    largest_cluster = F.max(struct("count", "family"))["family"].alias("largest")
    bucket_stats = (
        clustered.groupBy("bucket", "family")
        .count()
        .groupBy("bucket")
        .agg(largest_cluster, count("*").alias("families"))
    )
    unresolved_buckets = materialize(bucket_stats.filter(col("families") > 1))
    return materialize(
        clustered.join(unresolved_buckets, "bucket").withColumn(
            "is_stray", col("family") != col("largest")
        )
    )


def _prune_by_similarity_bound(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the members whose Jaccard upper bound within their bucket meets the threshold.

    ``own`` counts a node's unique shingles, which occur in no other unresolved node. The bound assumes a match that
    contains all of the node's other shingles and has the minimum unique shingle count in the bucket.
    """
    unresolved_sets = shingle_sets.join(
        unresolved.select("node"), "node", "left_semi"
    ).withColumn("set", xxhash64("shingles"))
    by_shingle = unresolved_sets.select(
        "node", "set", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_freqs = by_shingle.agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("set").alias("set"),
    )
    unique_counts = (
        doc_freqs.filter("holders = 1")
        .groupBy("node", "set")
        .count()
        .groupBy("node")
        .agg(F.min("count").alias("own"))
    )
    member_stats = materialize(
        unresolved.join(unique_counts, "node", "left").fillna(0, "own")
    )
    min_unique_counts = materialize(
        member_stats.groupBy("bucket").agg(F.min("own").alias("fewest"))
    )
    max_overlap = col("n_shingles") - col("own")
    can_match = _is_similar(
        max_overlap, col("n_shingles") + max_overlap + col("fewest"), min_percent
    )
    return materialize(member_stats.join(min_unique_counts, "bucket").filter(can_match))


def _links_between_blocks(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return a spanning forest of the edges between ``is_stray`` members and the other members of their buckets.

    Each node is assigned to one block across all its buckets, grouped by highest-ranked pivot. Its shingle set is
    therefore shuffled once per block it is compared with, regardless of how many bands they share.
    """
    weight = greatest(F.max("n_shingles"), lit(BLOCK_SHINGLES // BLOCK_NODES)).alias(
        "weight"
    )
    top_pivot = F.max("pivot")["node"]
    blocking_key = xxhash64(top_pivot, top_pivot == F.max("family")).alias("crowd")
    node_weights = materialize(unresolved.groupBy("node").agg(weight, blocking_key))
    block_counts = materialize(
        node_weights.groupBy("crowd").agg(
            ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts")
        )
    )
    block_id = xxhash64("crowd", random_bucket("node", col("parts"))).alias("block")
    node_blocks = node_weights.join(block_counts, "crowd").select("node", block_id)
    member_blocks = materialize(
        unresolved.select("bucket", "node", "is_stray").join(node_blocks, "node")
    )

    # Pair is_stray members with every block in their bucket, and other members only with blocks that contain one.
    bucket_blocks = member_blocks.groupBy("bucket", col("block").alias("other")).agg(
        F.max("is_stray").alias("has_stray")
    )
    join_flag = explode(
        when(col("has_stray"), lit([True, False])).otherwise(lit([True]))
    ).alias("is_stray")
    node_block_pairs = member_blocks.join(
        materialize(bucket_blocks.select("bucket", "other", join_flag)),
        ["bucket", "is_stray"],
    )
    replicated_sets = materialize(
        node_block_pairs.select("node", "block", "other").distinct()
    ).join(shingle_sets, "node")
    block_pairs = replicated_sets.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    forest = block_pairs.groupBy("low", "high").applyInArrow(
        lambda table: _compare_blocks(table, min_percent), FOREST_SCHEMA
    )
    # Materialize here, because another Python operator in the same task would need a second worker per core.
    return materialize(forest)


def _is_similar(overlap, size_sum, min_percent: int):
    """Check the Jaccard threshold in integer arithmetic, for columns or arrays. ``size_sum`` is ``|A| + |B|``."""
    return (100 + min_percent) * overlap >= min_percent * size_sum


def _compare_blocks(block_pair: pa.Table, min_percent: int) -> pa.Table:
    """Return a spanning forest of the similar nodes across two blocks, or within a single block.

    Shared shingles are counted by multiplying incidence matrices.
    """
    nodes = block_pair["node"].to_numpy()
    blocks = block_pair["block"].to_numpy()
    shingle_sets = block_pair["shingles"].combine_chunks()
    in_low = blocks == block_pair["low"].to_numpy()
    in_high = blocks == block_pair["high"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    row_idx = np.repeat(np.arange(len(nodes)), sizes)
    _, col_idx, doc_freqs = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    for block_mask in (in_low, in_high):
        is_shared &= (
            np.bincount(col_idx[block_mask[row_idx]], minlength=len(doc_freqs)) > 0
        )
    row_idx = row_idx[is_shared[col_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]]

    overlap = np.zeros((in_low.sum(), in_high.sum()), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(nodes), min(_SHINGLES_PER_PRODUCT, num_shared - start)), np.float32
        )
        in_chunk = (col_idx >= start) & (col_idx < start + _SHINGLES_PER_PRODUCT)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (incidence[in_low] @ incidence[in_high].T).astype(np.int64)
    low_idx, high_idx = np.nonzero(
        _is_similar(overlap, sizes[in_low, None] + sizes[in_high], min_percent)
    )
    return pa.Table.from_batches(
        [union_find(nodes[in_low][low_idx], nodes[in_high][high_idx])]
    )


def _compute_band_keys(
    shingle_words: int, band_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, sizes = superminhash.shingle_sets(batch["text"], shingle_words)
        keys = superminhash.band_keys(
            superminhash.compute_signatures(shingles, sizes), band_rows
        )
        fingerprints = [
            xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
        ]
        is_excluded = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary(), mask=is_excluded),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
                ),
            }
        )


def _shingle_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, sizes = superminhash.shingle_sets(batch["text"], shingle_words)
        shingle_sets = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), shingles.view(np.int64)
        )
        yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})
