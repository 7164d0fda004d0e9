"""All personal data and keys in this file are made up for the test."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

from meterloom.llm import queries
from meterloom.llm.pseudonyms import PII_KINDS, pseudonymize, restore
from tests.llm.support import make_documents, prose, with_conflicting_columns

KEY = "a key for the test"
VALUES = {
    "email": ["Ann.Lee-42@mail.example.com", "éa_b7c9@example.org"],
    "phone": ["+1 (555) 555-0142", "555-555-0142", "+44 20 7946 0958"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.17", "0.99.100.255"],
    "date": ["1984-02-29", "29.02.1984", "29/02/1984", "1900/01/01"],
}


def pseudonymize_texts(spark, texts, key=KEY, operator=pseudonymize) -> list[str]:
    return [
        row.text
        for row in sorted(
            operator(make_documents(spark, enumerate(texts)), key).collect()
        )
    ]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def test_pseudonymization_preserves_format_and_is_reversible(spark):
    cases = [
        (kind, f"See ({value}), or {value}.")
        for kind, values in VALUES.items()
        for value in values
    ]
    texts = [text for _, text in cases]

    actual = sorted(
        pseudonymize(make_documents(spark, enumerate(texts)), KEY).collect()
    )

    for (kind, text), row in zip(cases, actual, strict=True):
        assert row.text != text and shape(row.text) == shape(text)
        assert re.fullmatch(r"See \((.+)\), or \1\.", row.text)
        assert [row[f"n_{pii_kind}"] for pii_kind in PII_KINDS] == [
            2 * (pii_kind == kind) for pii_kind in PII_KINDS
        ]
    assert (
        pseudonymize_texts(spark, [row.text for row in actual], operator=restore)
        == texts
    )
    assert not set(pseudonymize_texts(spark, texts, "another key")) & {
        row.text for row in actual
    }


def test_pseudonyms_are_consistent_across_formats(spark):
    date_formats = {
        "1984-03-05T10:00": "%Y-%m-%dT10:00",
        "5.3.1984": "%d.%m.%Y",
        "March 5, 1984": "%B %d, %Y",
    }
    texts = [
        *VALUES["phone"][:2],
        *VALUES["card"][:2],
        "ANN@Example.com",
        "ann@example.com",
        *date_formats,
    ]
    (
        intl_phone,
        national_phone,
        plain_card,
        spaced_card,
        upper_email,
        lower_email,
        *date_strings,
    ) = pseudonymize_texts(spark, texts)
    assert (
        extract_digits(intl_phone) == f"1{extract_digits(national_phone)}"
        and plain_card == extract_digits(spaced_card)
        and upper_email.lower() == lower_email
    )
    (parsed_date,) = {
        datetime.strptime(text, fmt)
        for text, fmt in zip(date_strings, date_formats.values())
    }
    assert parsed_date != datetime(1984, 3, 5)


def test_pseudonyms_are_valid_and_never_collide(spark):
    rng = random.Random(1)
    cards = [
        number
        for number in (str(rng.randrange(10**15, 10**16)) for _ in range(3000))
        if passes_luhn(number)
    ]
    groups = [
        cards,
        [f"{area:03}-12-3456" for area in range(1, 900) if area != 666],
        [f"10.0.{i % 3}.{i}" for i in range(256)],
        [str(date(2099, 12, 31) - timedelta(days=97 * i)) for i in range(750)],
        [f"{i:02}@example.com" for i in range(100)],
    ]

    actual = [
        text.split(", ")
        for text in pseudonymize_texts(spark, [", ".join(group) for group in groups])
    ]

    assert [len(set(group)) for group in actual] == [len(group) for group in groups]
    assert all(
        passes_luhn(new) and new[0] == old[0] and new != old
        for new, old in zip(actual[0], cards)
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in actual[1]
    )
    assert all(map(ipaddress.ip_address, actual[2]))
    assert all(
        1900 <= date.fromisoformat(iso_date).year <= 2099 for iso_date in actual[3]
    )
    assert sorted(actual[4]) == groups[4] != actual[4]


def test_pii_near_matches_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "666-12-3456",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
        "2023-02-29",
        "1899-12-31",
    ]
    texts += [
        "x4111111111111111",
        "3.4111111111111111",
        "9" * 40,
        "ann@localhost",
        "99/99/9999",
    ]
    texts += ["\u0664" + "\u0661" * 15]
    assert pseudonymize_texts(spark, texts) == texts


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(200_000, 1)
    rows = [
        (1, None, None),
        (2, ""),
        (None, "192.0.2.17"),
        (None, "192.0.2.17"),
        (3, f"{long_text} 192.0.2.17"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_ip")
    actual = pseudonymize(docs, KEY).collect()
    pseudonym = actual[2].text
    assert [(row.text, row.n_ip) for row in actual] == [
        (None, 0),
        ("", 0),
        (pseudonym, 1),
        (pseudonym, 1),
        (f"{long_text} {pseudonym}", 1),
    ]
    assert {(row.found, row["odd.name"]) for row in actual} == {("mine", "mine")}
    assert pseudonymize(docs.limit(0), KEY).isEmpty()


def test_query_changes_only_documents_with_pii_without_python_udfs_or_shuffle(
    spark, corpus, capsys
):
    texts = dict(
        queries.read(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    actual_df = queries.pseudonymized_documents(spark, corpus)
    for doc_id, text, *counts in actual_df.collect():
        assert (text != texts[doc_id]) == any(counts)
        assert not any(
            value in text
            for value in re.findall(r"\S+@\S+|555-\d{4}|(?:\d+\.){3}\d+", texts[doc_id])
        )
    actual_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
