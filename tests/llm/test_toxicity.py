"""The abusive text in this file is synthetic test data."""

import random
import zlib

import pytest

from meterloom.llm import queries, toxicity
from meterloom.session import create_small_dataframe
from tests.llm.support import (
    make_documents,
    prose,
    with_conflicting_columns,
    random_words,
)

INSULTS = ["dolt", "nitwit", "blockhead", "oaf", "numbskull"]
LABELS = "doc_id long, toxic int"


def abusive(count: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = random_words(count, seed)
    for index in rng.sample(range(count), max(2, count // 25)):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


ROWS = [(i, (abusive if i % 5 == 0 else prose)(40 + i, i)) for i in range(300)]
# Near-duplicates of one abusive text. The model must not learn its benign words as toxicity signals.
NEAR_DUPLICATE_ROWS = [
    (1000 + 5 * i, f"{abusive(200, 'copied')} {prose(2, i)}") for i in range(100)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = ROWS + NEAR_DUPLICATE_ROWS
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows),
        (None, 1),
        (1, None),
        (0, 1),
        (9999, 1),
    ]
    docs = make_documents(spark, [*rows, ROWS[1], (None, "x"), (2, None)])
    return toxicity.train(docs, create_small_dataframe(spark, labels, LABELS))


def score_texts(spark, model, texts) -> list[float]:
    scored_df = toxicity.score_toxicity(make_documents(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.collect())]


def test_classifies_unseen_texts(spark, model):
    sizes = range(50, 2000, 50)
    assert (
        min(
            score_texts(
                spark,
                model,
                [abusive(size, -size).upper().replace(" ", "», «") for size in sizes],
            )
        )
        >= 0.5
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [prose(200, "copied"), *(prose(size, -size) for size in sizes)],
            )
        )
        < 0.5
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = prose(300_000, "long")
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, f"{clean_text} {' la '.join(INSULTS * 2)}"]
    )
    assert clean_score < 0.5 <= toxic_score <= 1


def test_filter_preserves_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, None, None),
        (2, ""),
        (None, " \n"),
        (3, "ba 😀"),
        (3, "ba 😀"),
        (4, abusive(80, "gone")),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:-1]
    assert toxicity.drop_toxic(docs.limit(0), model).isEmpty()
    assert all(0 <= score < 0.5 for score in score_texts(spark, model, [None, ""]))


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(0, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    degenerate_model = toxicity.train(
        make_documents(spark, ROWS[:10]), create_small_dataframe(spark, labels, LABELS)
    )
    assert max(score_texts(spark, degenerate_model, [ROWS[0][1], None])) < 0.5


def test_insufficient_sample_bytes_yield_identical_dictionaries(spark):
    labels = create_small_dataframe(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in ROWS], LABELS
    )
    non_toxic_dict, toxic_dict = toxicity.train(
        make_documents(spark, ROWS), labels, sample_bytes=10
    ).dictionaries
    assert non_toxic_dict == toxic_dict


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    labels = dict(
        queries.read(spark, corpus, "labels").select("doc_id", "toxic").collect()
    )
    actual = queries.toxicity_scores(spark, corpus).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(row.predicted == (row.score >= 0.5) for row in actual)
    held_out = {
        row.doc_id: row.predicted
        for row in actual
        if row.held_out and row.doc_id in labels
    }
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        hits = [
            predicted == label
            for doc_id, predicted in held_out.items()
            if labels[doc_id] == label
        ]
        assert sum(hits) >= min_recall * len(hits) > 0

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    create_small_dataframe(spark, flipped_labels, LABELS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read(spark, corpus, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        actual
    )
