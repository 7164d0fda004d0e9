"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterloom.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "lines",
    "places",
    "draw",
    "size",
    "kept",
    "salt",
    "count",
    "found",
    "gains",
    "odd.name",
)

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    return create_small_dataframe(
        spark,
        [
            (i, text, "en", source, len(text or ""))
            for i, text, source in rows_with_source
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def run_sql(data_dir: str, table: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(statement).fetchall()
