"""Exact Hamming nearest-neighbour search by incremental multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into 16-bit segments, each the key of a hash table. Every step increases one segment's search radius
by one bit. A code still unseen after step ``t`` (zero-based) differs by more than the radius in every segment, and so
by more than ``t`` bits in total. The search can stop once its ``k``-th distance is at most ``t`` without missing ties.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    get,
    length,
    lit,
    lpad,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from meterloom.llm.batches import sizes_to_offsets, concat_ranges
from meterloom.llm.block_search import (
    BATCH_QUERIES,
    is_valid_vector,
    kth_smallest,
    top_k,
)

_SEGMENT_BITS = 16
# The hash tables perform best with about one code per key.
BLOCK_ROWS = 2**_SEGMENT_BITS // 2

_KEYS = np.arange(2**_SEGMENT_BITS)
_FLIP_MASKS_BY_RADIUS = [
    _KEYS[np.bitwise_count(_KEYS) == radius] for radius in range(_SEGMENT_BITS + 1)
]


def sign_code(vector_col: str) -> Column:
    """Encode a vector as bytes with one bit per component, set if positive. Returns null for an invalid vector."""

    def encode_byte(byte_index: Column) -> Column:
        bits = (
            when(get(vector_col, byte_index * 8 + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return lpad(F.hex(sum(bits, lit(0))), 2, "0")

    byte_indices = sequence(lit(0), floor((size(vector_col) - 1) / 8).cast("int"))
    return when(
        is_valid_vector(vector_col),
        unhex(array_join(transform(byte_indices, encode_byte), "")),
    )


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return each query's exact ``k`` nearest codes by Hamming distance, as ``query_id, rank, vec_id, distance``.

    Both inputs have ``vec_id`` and ``code`` (bytes); other columns are ignored. Rows with a null id or a null or empty
    code are dropped. A query is compared with codes of the same length, excluding its own id, and all of them are
    returned if there are fewer than ``k``. Ties go to the smaller id, rows are deduplicated by id, and empty inputs
    return no rows.
    """

    def prepare_items(df: DataFrame) -> DataFrame:
        items_df = df.select(
            "vec_id", col("code").alias("item"), length("code").alias("width")
        )
        return items_df.filter(col("width") > 0)

    neighbours = top_k(
        prepare_items(codes),
        prepare_items(queries),
        search_block,
        k,
        block_rows,
        batch_queries,
    )
    return neighbours.withColumn("distance", col("distance").cast("int"))


def search_block(
    codes: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the indices and distances of the block's rows found by probing the hash tables."""
    segments = _split_segments(codes)
    tables = [
        (np.argsort(keys), sizes_to_offsets(np.bincount(keys, minlength=len(_KEYS))))
        for keys in segments.T
    ]
    for query, self_index in zip(_split_segments(queries), own):
        unseen = np.arange(len(codes)) != self_index
        max_candidates = unseen.sum()
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        for step in range(len(tables) * _SEGMENT_BITS + 1):
            radius, segment = divmod(step, len(tables))
            row_indices, offsets = tables[segment]
            probes = _FLIP_MASKS_BY_RADIUS[radius] ^ int(query[segment])
            hits = row_indices[
                concat_ranges(offsets[probes], offsets[probes + 1] - offsets[probes])
            ]
            hits = hits[unseen[hits]]
            unseen[hits] = False
            candidates = np.append(candidates, hits)
            distances = np.append(
                distances, np.bitwise_count(segments[hits] ^ query).sum(axis=1)
            )
            if kth_smallest(distances, k) <= step or len(candidates) == max_candidates:
                break
        yield candidates, distances


def _split_segments(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, codes.shape[1] % 2)))).view(
        np.uint16
    )
