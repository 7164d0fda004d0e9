"""End-to-end tests for the corpus pipeline. The abusive text is synthetic test data."""

from collections import Counter

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from meterloom.session import create_small_dataframe
from tests.llm.support import make_documents, prose, with_conflicting_columns
from tests.llm.test_toxicity import LABELS, abusive
from tests.support import assert_same_rows

FOOTER = "subscribe to our letter"


def run(spark, tmp_path, docs, labels) -> list[list]:
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_dataframe(spark, labels, LABELS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    return [df.collect() for df in (*stage_outputs, packed)]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer_file):
    clean = [(n, f"{prose(80, n)}\n{FOOTER}", f"site {n % 6}") for n in range(120)]
    toxic = [(200 + n, abusive(80, -n - 1), "site 0") for n in range(60)]
    duplicates = [
        (300, f"{prose(80, 7)} extra", "site 1"),
        clean[8],
        (301, FOOTER, "site 2"),
    ]
    edge_cases = [
        (400, None, None),
        (401, "", "site 0"),
        (None, prose(30, None), "site 0"),
        (402, prose(40_000, 402), None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, clean + toxic + duplicates + edge_cases),
        "score",
        "n_removed",
        "ids",
    )
    labels = [(doc_id, 0) for doc_id, *_ in clean] + [
        (doc_id, 1) for doc_id, *_ in toxic[:50]
    ]

    non_toxic, without_boilerplate, deduplicated, mixed, packed = run(
        spark, tmp_path, docs, labels
    )

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert {row.doc_id for row in non_toxic} - {
        row.doc_id for row in without_boilerplate
    } == {301}
    assert [
        row.doc_id for row in without_boilerplate if FOOTER in (row.text or "")
    ] == [0]
    assert all(row.n_chars == len(row.text or "") for row in without_boilerplate)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in clean + edge_cases
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 3
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert len({(chunk.sequence_id, chunk.offset) for chunk in packed}) == len(packed)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in set(mixed):
        chunks = sorted(
            {(chunk.start, chunk.ids) for chunk in packed if chunk.doc_id == row.doc_id}
        )
        ids = np.frombuffer(b"".join(token_bytes for _, token_bytes in chunks), "<u4")
        assert tokenizer.decode(ids[:-1].tolist()) == (row.text or "")


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert run(spark, tmp_path, make_documents(spark, []), []) == [[]] * 5


def test_task_retries_do_not_change_stage_outputs(spark, corpus, tmp_path):
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("A failure made up for the test.")

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        rows_after_retry = stage(
            spark, docs.mapInArrow(fail_first_attempt, docs.schema), corpus
        ).collect()
        failure_marker.unlink()
        assert_same_rows(rows_after_retry, stage(spark, docs, corpus))
