"""Compare collision-counting and Hamming nearest-neighbour search with brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from meterloom.llm import collision_search, hamming_search, queries
from meterloom.llm.collision_search import nearest_neighbours
from meterloom.llm.hamming_search import nearest_codes, sign_code
from meterloom.session import create_small_dataframe
from tests.llm.support import run_sql
from tests.support import assert_same_rows

VECTORS = "vec_id long, embedding array<float>"
CODES = "vec_id long, code binary"


def brute_force_knn(items: dict, query_ids, distance_fn, k=10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        neighbours = sorted(
            (distance_fn(items[query_id], item), vec_id)
            for vec_id, item in items.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:k], start=1)
        ]
    return rows


def hamming(a: bytes, b: bytes) -> int:
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


@pytest.mark.parametrize("clusters, scale", [(1, 1.0), (40, 1e-6)])
def test_collision_search_has_high_recall_at_any_scale(spark, clusters, scale):
    rng = np.random.default_rng(1)
    points = 5 * rng.standard_normal((clusters, 64))[
        np.arange(4000) % clusters
    ] + rng.standard_normal((4000, 64))
    vectors = dict(enumerate((points * scale).astype(np.float32).tolist()))
    df = create_small_dataframe(spark, vectors.items(), VECTORS)

    actual = nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), block_rows=2000, batch_queries=25
    ).collect()

    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors, range(0, 4000, 100), math.dist
        )
    }
    assert len(actual) == 400
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        expected
    )
    for row in actual:
        assert row.distance == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )


def test_both_indexes_prune_candidates_within_a_block():
    rng = np.random.default_rng(2)
    query_indices = np.arange(5)
    points = rng.standard_normal((200, 64))[
        np.arange(8000) % 200
    ] + 0.2 * rng.standard_normal((8000, 64))
    codes = np.packbits(points > 0, axis=1)
    threshold = collision_search.collision_threshold(128, 0.05)
    collision_results = collision_search.search_block(
        points, points[query_indices], query_indices, 10, lines=128, threshold=threshold
    )
    for candidates, _ in [
        *collision_results,
        *hamming_search.search_block(codes, codes[query_indices], query_indices, 10),
    ]:
        assert 10 <= len(candidates) < 100


def test_collision_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [1, 3]),
        (2, [1, -3]),
        (2, [1, -3]),
        (7, [1, 0]),
        (8, [2.0**100, 0]),
        (9, [1, 0, 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 0]]
    df = create_small_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 0])],
        VECTORS,
    )
    df = df.withColumns(
        dict.fromkeys(("item", "width", "block", "distance"), lit("mine"))
    )

    actual_df = nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 9 OR vec_id IS NULL")
    )

    assert_same_rows(
        actual_df, [(0, 1, 7, 0.0), (0, 2, 2, 3.0), (0, 3, 5, 3.0), (0, 4, 8, 2.0**100)]
    )
    assert (
        nearest_neighbours(df.limit(0), df).isEmpty()
        and nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_collision_search_handles_identical_vectors(spark):
    df = create_small_dataframe(
        spark, [(vec_id, [0.5, 2.0]) for vec_id in range(300)], VECTORS
    )
    actual_df = nearest_neighbours(df, df.filter("vec_id = 1"), k=3, block_rows=100)
    assert_same_rows(actual_df, [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)])


@pytest.mark.parametrize("width", [1, 5, 16])
def test_hamming_search_is_exact_with_ties_and_skewed_codes(spark, width):
    rng = np.random.default_rng(width)
    codes = {
        vec_id: bytes(width) if vec_id % 3 == 0 else rng.bytes(width)
        for vec_id in range(1500)
    }
    df = create_small_dataframe(spark, codes.items(), CODES)
    actual_df = nearest_codes(
        df, df.filter("vec_id % 100 = 0"), block_rows=600, batch_queries=8
    )
    assert_same_rows(actual_df, brute_force_knn(codes, range(0, 1500, 100), hamming))


def test_hamming_search_skips_invalid_codes_and_reaches_max_distance(spark):
    rows = [
        (0, b"\0\0\0\0"),
        (1, b"\xff" * 4),
        (1, b"\xff" * 4),
        (2, None),
        (3, b""),
        (4, b"\0"),
        (None, b"\0\0\0\0"),
    ]
    df = create_small_dataframe(spark, rows, CODES).withColumn("item", lit("mine"))
    assert_same_rows(nearest_codes(df, df), [(0, 1, 1, 32), (1, 1, 0, 32)])
    assert nearest_codes(df.limit(0), df.limit(0)).isEmpty()


def test_sign_codes_have_one_bit_per_component(spark):
    vectors = [[1, -1, 0, 2, -3, -3, -3, 1, 4], [0, 0], [1, None], [math.nan], [], None]
    actual = (
        create_small_dataframe(spark, enumerate(vectors), VECTORS)
        .select(sign_code("embedding"))
        .collect()
    )
    assert [code for (code,) in actual] == [bytes([0b10010001, 0b10000000])] + [
        None
    ] * 5


def test_hamming_neighbours_match_reference_sql(spark, corpus):
    expected = run_sql(corpus, "embeddings", queries.HAMMING_NEIGHBOURS_SQL)
    assert len(expected) == 50
    assert_same_rows(queries.hamming_neighbours(spark, corpus), expected)


def test_euclidean_neighbours_have_high_recall_on_corpus(spark, corpus):
    vectors = dict(
        queries.read(spark, corpus, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual_df = queries.euclidean_neighbours(spark, corpus)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors, range(0, 500, 100), math.dist
        )
    }
    assert actual_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert len(
        expected & {(row.query_id, row.vec_id) for row in actual_df.collect()}
    ) >= 0.9 * len(expected)
