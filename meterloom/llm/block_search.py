"""Distributed top-k search where neither the corpus nor the queries have to fit on one machine."""

import math
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
)

from meterloom.functions.draws import random_bucket
from meterloom.session import SHUFFLE_PARTITIONS_CONF

BLOCK_ROWS = 16_384
BATCH_QUERIES = 16_384

# A search function takes a block's items, the query items, each query's own row index in the block (or -1) and k.
# For each query it yields the row indices of the verified candidates and their distances.
SearchFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], Iterable[tuple[np.ndarray, np.ndarray]]
]


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null or non-finite component."""
    all_finite = forall(
        vector_col, lambda component: coalesce(F.abs(component) < math.inf, lit(False))
    )
    return all_finite & exists(vector_col, lambda component: component != 0)


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    search: SearchFn,
    k: int,
    block_rows: int,
    batch_queries: int,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours of the same width, as ``query_id, rank, vec_id, distance``.

    Both inputs have ``vec_id``, ``item`` (an array or bytes) and ``width``. They are hash-partitioned by id into
    blocks and batches of bounded size, so duplicate items cause no skew. Each task indexes one block and searches it
    for one query batch, and only the top ``k`` per task are merged. A query never matches its own id. Ties go to the
    smaller id. Rows with a null id are dropped, and rows that share an id are deduplicated to the smallest item.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    corpus, queries = (df.filter(col("vec_id").isNotNull()) for df in (corpus, queries))
    n_blocks = max(1, math.ceil(corpus.count() / block_rows))
    n_batches = max(1, math.ceil(queries.count() / batch_queries))
    # The search is compute-heavy relative to its input size, so AQE must not coalesce these partitions by size.
    n_partitions = min(
        4 * n_blocks * n_batches,
        int(corpus.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)),
    )
    keys = ("width", "block", "batch")

    def partition_and_group(df: DataFrame, block: Column, batch: Column) -> GroupedData:
        columns = (col(name).alias(name) for name in ("vec_id", "item", "width"))
        keyed_df = df.select(*columns, block.alias("block"), batch.alias("batch"))
        return keyed_df.repartition(n_partitions, *keys).groupBy(*keys)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))

    corpus_groups = partition_and_group(
        corpus, random_bucket("vec_id", n_blocks), explode_range(n_batches)
    )
    query_groups = partition_and_group(
        queries, explode_range(n_blocks), random_bucket("vec_id", n_batches)
    )
    candidates = corpus_groups.cogroup(query_groups).applyInArrow(
        partial(_search_block, search, k), "query_id long, vec_id long, distance double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def _search_block(
    search: SearchFn, k: int, block: pa.Table, batch: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(batch):
        (ids, items), (query_ids, queries) = _deduplicate_by_id(
            block
        ), _deduplicate_by_id(batch)
        self_indices = np.where(
            np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        for query_id, (candidates, distances) in zip(
            query_ids, search(items, queries, self_indices, k)
        ):
            within_cutoff = distances <= kth_smallest(distances, k)
            candidates = candidates[within_cutoff]
            distances = distances[within_cutoff]
            top_indices = np.lexsort((candidates, distances))[:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[candidates[top_indices]],
                    distances[top_indices],
                )
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        names=["query_id", "vec_id", "distance"],
    )


def kth_smallest(distances: np.ndarray, k: int) -> float:
    """Return the ``k``-th smallest distance, or infinity if there are fewer than ``k``."""
    return (
        float(np.partition(distances, k - 1)[k - 1])
        if len(distances) >= k
        else math.inf
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy().astype(np.int64)
    column = table["item"].combine_chunks()
    if pa.types.is_nested(column.type):
        items = column.flatten().to_numpy().reshape(len(ids), -1)
    else:
        items = np.frombuffer(
            b"".join(column.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(len(ids), -1)
    order = (
        np.lexsort((*items.T[::-1], ids))
        if len(np.unique(ids)) < len(ids)
        else np.argsort(ids)
    )
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, items[order[first_indices]]
