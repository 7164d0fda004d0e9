import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm import near_duplicates, superminhash
from meterloom.llm.components import connected_components
from meterloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from meterloom.llm.superminhash import SIGNATURE_SIZE
from meterloom.session import create_small_dataframe
from tests.llm.support import (
    make_documents,
    prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_clusters(texts: dict, width: int, min_percent: int) -> list[tuple]:
    shingle_sets, component = {i: shingles(text, width) for i, text in texts.items()}, {
        i: i for i in texts
    }
    for a, b in combinations(texts, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= min_percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {
                i: low if root == high else root for i, root in component.items()
            }
    return [(i, len(shingle_sets[i]), component[i], component[i] == i) for i in texts]


def replace_random_words(
    words: list[str], num_replacements: int, rng: random.Random
) -> list[str]:
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        f"new{rng.random()}" if index in indices else word
        for index, word in enumerate(words)
    ]


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 7, 300, 3000])
    elements = np.random.default_rng(1).integers(0, 2**64, sizes.sum(), np.uint64)
    row_ids = np.arange(len(elements))
    shuffled = np.tile(np.arange(SIGNATURE_SIZE), (len(elements), 1))
    hash_matrix = np.zeros((len(elements), SIGNATURE_SIZE), np.int64)
    for rank in range(SIGNATURE_SIZE):
        swap_indices, hash_values = superminhash.draw_shuffle_step(elements, rank)
        shuffled[row_ids, rank], shuffled[row_ids, swap_indices] = (
            shuffled[row_ids, swap_indices],
            shuffled[row_ids, rank],
        )
        hash_matrix[row_ids, shuffled[:, rank]] = hash_values

    for signature, set_hashes in zip(
        superminhash.compute_signatures(elements, sizes),
        np.split(hash_matrix, sizes.cumsum()[:-1]),
    ):
        assert not len(set_hashes) or np.array_equal(signature, set_hashes.min(axis=0))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(2).integers(0, 2**64, (500, 40), np.uint64)
    left, right = (
        superminhash.compute_signatures(part.ravel(), np.full(500, 30))
        for part in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingles_match_reference_sizes_and_overlaps(width):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "A b",
        "a\x0bb\x0c",
        "É b",
        "é b",
        "a\xa0b",
        "a b c a b c a b",
        "b c a b c d e",
    ]
    hashes, sizes = superminhash.shingle_sets(pa.array(texts), width)
    actual = [set(part) for part in np.split(hashes, sizes.cumsum()[:-1])]
    expected = [shingles(t, width) for t in texts]
    assert sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize("width, percent, large", [(3, 85, False), (5, 80, True)])
def test_groups_match_brute_force_near_threshold(
    spark, request, monkeypatch, width, percent, large
):
    if large:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    rng = random.Random(width)
    original = random_words(200, "original")
    chain = [random_words(150, "chain")]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 3, rng))
    # With the original excluded, these variants are sparsely connected, so no single pivot resolves their buckets.
    variants = [
        replace_random_words(original, rng.randint(2, 5), rng) for _ in range(120)
    ]
    unique_words = [f"w{i}" for i in range(99 + width)]
    boundary_cases = [
        unique_words,
        unique_words[: percent + width - 1],
        unique_words[-percent - width + 2 :],
    ]
    shared_prefix_docs = [
        random_words(90, "passage") + random_words(rng.randint(5, 30), seed)
        for seed in range(60)
    ]
    texts = [
        " ".join(words)
        for words in (*chain, *variants, *boundary_cases, *shared_prefix_docs)
    ]
    texts += [prose(60, "copy")] * 100 + [
        prose(60, "copy").upper(),
        None,
        "",
        " ",
        "one",
        "One",
        "one two",
    ]
    rng.shuffle(texts)

    actual = near_duplicate_groups(
        make_documents(spark, enumerate(texts)),
        shingle_words=width,
        min_percent=percent,
    )

    assert_same_rows(
        actual, brute_force_clusters(dict(enumerate(texts)), width, percent)
    )


def test_skips_block_comparison_for_pages_sharing_only_a_template(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_links_between_blocks")
    template = prose(200, "template")
    texts = {
        n: " ".join([template, *(f"own{n}.{index}" for index in range(26 + n % 50))])
        for n in range(200)
    }
    actual = near_duplicate_groups(make_documents(spark, texts.items()))
    assert_same_rows(actual, brute_force_clusters(texts, 5, 80))


def test_keeps_one_document_per_group_with_edge_case_rows_and_conflicting_columns(
    spark,
):
    text, long_text = prose(100, 1), prose(150_000, 2)
    expected_rows = [
        (-4, text, None),
        (None, text),
        (5, None),
        (6, None),
        (7, ""),
        (8, long_text),
    ]
    expected_rows.append((10, f"{long_text} {prose(50_000, 3)}"))
    duplicate_rows = [
        (-4, text, None),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, f"{long_text} more"),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, expected_rows + duplicate_rows))
    )
    assert_same_rows(
        actual, with_conflicting_columns(make_documents(spark, expected_rows))
    )


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long").repartition(8)
    )
    assert_same_rows(
        actual,
        [(node, 0) for node in range(1, 100)]
        + [(n, 1000) for n in (*range(1001, 3000), 5000)],
    )
