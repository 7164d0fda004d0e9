import pytest

from meterloom.llm import queries
from meterloom.llm.boilerplate import remove_boilerplate
from tests.llm.support import make_documents, run_sql, with_conflicting_columns
from tests.support import assert_same_rows


def test_detects_boilerplate_by_distinct_sites_not_frequency(spark):
    rows = [
        (1, "menu\nown 1\n\n menu\r\nrefrain", "a"),
        (2, "own 2\n\nmenu\n", "b"),
        (3, "\tmenu", None),
    ]
    rows += [(10 + i, "refrain\nMenu", "ab"[i % 2]) for i in range(20)]
    docs = make_documents(spark, rows)
    unchanged_rows = [(doc_id, text, 0) for doc_id, text, _ in rows[3:]]

    def clean_docs(**options):
        return remove_boilerplate(docs, min_sites=3, **options).select(
            "doc_id", "text", "n_removed"
        )

    assert_same_rows(
        clean_docs(),
        [(1, "own 1\n\nrefrain", 2), (2, "own 2\n\n", 1), (3, "", 1), *unchanged_rows],
    )
    assert_same_rows(
        clean_docs(keep_first=True),
        [(1, rows[0][1], 0), (2, "own 2\n\n", 1), (3, "", 1), *unchanged_rows],
    )


@pytest.mark.parametrize("large", [False, True])
def test_threshold_is_exact_despite_approximate_sketches(spark, request, large):
    if large:
        request.getfixturevalue("as_if_huge")
    site_counts = [1, 50, *range(285, 316), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(900)
    ]
    actual = (
        remove_boilerplate(make_documents(spark, rows), min_sites=300, sketch_bits=7)
        .filter("doc_id = 0")
        .first()
    )
    assert actual.text.split("\n") == [f"on {n} sites" for n in site_counts if n < 300]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unique_lines = [f"line {i}" for i in range(30_000)]
    long_text = "\nmenu\n".join(unique_lines)
    rows = [(None, "menu\nx", "a"), (1, "menu\ny", "a"), (1, "menu\ny", "a")]
    rows += [(2, None, None), (3, "", "b"), (4, long_text, "b")]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_removed", "site")

    actual = remove_boilerplate(docs, min_sites=2)

    expected = [
        (None, "x", 1),
        (1, "y", 1),
        (1, "y", 1),
        (2, None, 0),
        (3, "", 0),
        (4, "\n".join(unique_lines), 29_999),
    ]
    assert actual.columns == docs.columns
    assert_same_rows(
        actual.select("doc_id", "text", "n_removed", "lines"),
        [(*row, "mine") for row in expected],
    )
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(corpus, "documents", queries.WITHOUT_BOILERPLATE_SQL)
    assert any(n_removed for _, _, n_removed in expected)
    assert_same_rows(queries.without_boilerplate(spark, corpus), expected)
