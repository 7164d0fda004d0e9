"""Approximate Euclidean nearest-neighbour search by collision counting in query-centred windows.

Implements query-aware locality-sensitive hashing (Huang et al., VLDB 2015). Every vector is projected onto many
random lines, and each line's projections are stored in a sorted array. A vector collides with a query on a line if it
falls in a window around the query's projection. Widening the windows replaces rehashing at a larger radius (virtual
rehashing), so one index supports every radius.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from meterloom.functions.draws import SEED
from meterloom.llm.block_search import (
    BATCH_QUERIES,
    BLOCK_ROWS,
    is_valid_vector,
    kth_smallest,
    top_k,
)

# Window half-width, in search radii. Near this value, collisions best discriminate distances close to the radius.
_HALF_WINDOW = 1.6
_RADIUS_GROWTH = 1.25
_INITIAL_RADIUS_FRACTION = 1 / 8


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    lines: int = 128,
    miss_rate: float = 0.05,
    block_rows: int = BLOCK_ROWS,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, as ``query_id, rank, vec_id, distance``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed. Candidates that
    collide on enough of the ``lines`` projections are verified, so distances are exact, in double precision. A search
    stops once its radius reaches the ``k``-th distance; the probability of missing a true neighbour is then at most
    about ``miss_rate``.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    A query is compared with vectors of the same dimension, excluding its own id, and all of them are returned if there
    are fewer than ``k``. Ties go to the smaller id, rows are deduplicated by id, and empty inputs return no rows.
    """

    def prepare_items(df: DataFrame) -> DataFrame:
        valid_df = df.filter(is_valid_vector("embedding"))
        return valid_df.select(
            "vec_id", col("embedding").alias("item"), size("embedding").alias("width")
        )

    search = partial(
        search_block, lines=lines, threshold=collision_threshold(lines, miss_rate)
    )
    return top_k(
        prepare_items(vectors),
        prepare_items(queries),
        search,
        k,
        block_rows,
        batch_queries,
    )


def collision_threshold(lines: int, miss_rate: float) -> int:
    """Return the highest threshold that misses a vector at the search radius with probability at most ``miss_rate``."""
    p_collision = math.erf(_HALF_WINDOW / math.sqrt(2))
    pmf = [
        math.comb(lines, count)
        * p_collision**count
        * (1 - p_collision) ** (lines - count)
        for count in range(lines)
    ]
    return max(1, int(np.searchsorted(np.cumsum(pmf), miss_rate, side="right")))


def search_block(
    vectors: np.ndarray,
    queries: np.ndarray,
    own: np.ndarray,
    k: int,
    *,
    lines: int,
    threshold: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the indices and distances of the block's rows that reached the collision threshold."""
    vectors = vectors.astype(np.float64)
    directions = _random_projections(lines, vectors.shape[1])
    projections = directions @ vectors.T
    order = np.argsort(projections, axis=1)
    # Complex numbers sort by their real part first, so one binary search covers the sorted arrays of all lines.
    line_ids = np.arange(lines)
    keys = (
        line_ids[:, None] + 1j * np.take_along_axis(projections, order, axis=1)
    ).ravel()
    row_indices = order.astype(np.min_scalar_type(len(vectors))).ravel()
    deviations = np.linalg.norm(vectors - np.median(vectors, axis=0), axis=1)
    initial_radius = _INITIAL_RADIUS_FRACTION * float(
        np.median(deviations[deviations > 0]) if deviations.any() else 1
    )

    for query, self_index in zip(queries.astype(np.float64), own):
        centres = directions @ query
        radius = initial_radius
        low = high = np.searchsorted(keys, line_ids + 1j * centres).tolist()
        collisions = np.zeros(len(vectors), np.int64)
        unverified = np.arange(len(vectors)) != self_index
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        while unverified.any():
            new_low = np.searchsorted(
                keys, line_ids + 1j * (centres - _HALF_WINDOW * radius)
            ).tolist()
            new_high = np.searchsorted(
                keys, line_ids + 1j * (centres + _HALF_WINDOW * radius), side="right"
            ).tolist()
            new_hits = np.concatenate(
                [
                    row_indices[start:stop]
                    for start, stop in zip(new_low + high, low + new_high)
                ]
            )
            collisions += np.bincount(new_hits, minlength=len(vectors))
            low, high = new_low, new_high

            new_candidates = np.flatnonzero(
                unverified & ((collisions >= threshold) | math.isinf(radius))
            )
            unverified[new_candidates] = False
            candidates = np.append(candidates, new_candidates)
            distances = np.append(
                distances,
                np.sqrt(np.square(vectors[new_candidates] - query).sum(axis=1)),
            )
            if (kth_distance := kth_smallest(distances, k)) <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, kth_distance)
        yield candidates, distances


def _random_projections(lines: int, dimension: int) -> np.ndarray:
    """Generate directions that project a unit vector with variance 1, in orthogonal sets to reduce count variance."""
    rng = np.random.default_rng(SEED)
    set_size = min(lines, dimension)
    bases = [
        np.linalg.qr(rng.standard_normal((dimension, set_size))).Q.T
        for _ in range(math.ceil(lines / set_size))
    ]
    return np.vstack(bases)[:lines] * math.sqrt(dimension)
