import re
import textwrap
from itertools import pairwise

import pytest

from meterloom.llm import queries
from meterloom.llm.license_templates import FULL_TEXTS, TEMPLATES
from meterloom.llm.licenses import scan_licenses
from tests.llm.support import make_documents, prose, with_conflicting_columns


def dice_coefficient(left: str, right: str) -> float:
    a, b = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def run_license_scan(spark, texts, **options) -> list[list]:
    return [
        row.licenses
        for row in sorted(
            scan_licenses(make_documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_detects_each_license_in_embedded_rewrapped_comment(spark):
    comments = (
        textwrap.indent(textwrap.fill(text.upper(), 61), " * ")
        for text in FULL_TEXTS.values()
    )
    texts = [
        f"{prose(300, 1)}\n/* Copyright 2020 Ann Example\n{comment}\n */\n{prose(900, 2)}"
        for comment in comments
    ]
    actual = run_license_scan(spark, texts)
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(name, 1.0)] for name in FULL_TEXTS
    ]


def test_size_pruning_matches_brute_force(spark):
    texts = []
    for text in FULL_TEXTS.values():
        words = re.findall(r"\w+", text)
        texts += [
            " ".join(words[: len(words) * percent // 100])
            for percent in (55, 64, 68, 72, 90)
        ]
        texts += [
            f"{' '.join(words)} {prose(len(words) * percent // 100, percent)}"
            for percent in (30, 44, 48, 60)
        ]

    for text, matches in zip(texts, run_license_scan(spark, texts), strict=True):
        negated_score, name = min(
            (-dice_coefficient(text, template), name) for name, template in TEMPLATES
        )
        assert [match[:2] for match in matches] == (
            [(name, pytest.approx(-negated_score))] if -negated_score >= 0.8 else []
        )


def test_detects_notices_in_context_and_ignores_unrelated_mentions(spark):
    expected = {
        f"{prose(20, 1)}. Released under the MIT Licence. {prose(20, 2)}.": ["MIT"],
        "All rights reserved. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "// SPDX-License-Identifier: BSD-3-Clause\r\nint main() {}": ["BSD-3-Clause"],
        f"{prose(100_000, 3)}\nDistributed under the GNU General Public License, version 2": [
            "GPL-2.0"
        ],
        FULL_TEXTS["ISC"].replace("THE AUTHOR", "ANN EXAMPLE AND SONS"): ["ISC"],
        "A driving license is issued under the law of the land. Some rights were reserved.": [],
        "Released under the Invented License.": [],
    }
    assert [
        [match.license for match in matches]
        for matches in run_license_scan(spark, expected)
    ] == list(expected.values())


def test_custom_templates_break_ties_alphabetically(spark):
    templates = [
        ("b", "use it as you like"),
        ("a", "Use it, as you like!"),
        ("too short", "use"),
    ]
    assert run_license_scan(
        spark, ["USE IT AS YOU LIKE", "use"], templates=templates
    ) == [[("a", 1.0, 4)], []]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    notice = "All rights reserved."
    rows = [
        (None, notice, None),
        (1, notice),
        (1, notice),
        (2, None),
        (3, ""),
        (4, "| . \n\n"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "licenses", "units")
    actual = scan_licenses(docs)
    assert actual.columns == docs.columns
    assert sorted(len(row.licenses) for row in actual.collect()) == [0, 0, 0, 1, 1, 1]
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_query_detects_notices_without_python_udfs_or_cross_joins(
    spark, corpus, capsys
):
    actual = queries.document_licenses(spark, corpus)
    docs_with_notice = queries.read(spark, corpus, "documents").where(
        "text RLIKE 'icensed? under|MIT Lic|rights reserved'"
    )
    assert {row.doc_id for row in actual.collect() if row.license} == {
        row.doc_id for row in docs_with_notice.collect()
    }
    actual.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
