"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the last preserve
their input columns, regardless of name. Every stage handles nulls in any column, duplicate rows and empty input, and
processes the full text of each document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from meterloom.llm import (
    boilerplate,
    mixing,
    near_duplicates,
    packing,
    queries,
    toxicity,
)
from meterloom.llm.documents import unwrap_documents, wrap_documents
from meterloom.session import resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from all but their first document, and update ``n_chars``.

    Documents left blank by the removal are dropped. Unaffected documents are returned unchanged, even if empty.
    """
    wrapped_df = wrap_documents(docs, col("doc_id"), col("text"), col("source"))
    # The text is now a top-level column, so clear the struct's copy to avoid shuffling it twice.
    wrapped_df = wrapped_df.withColumn("row", col("row").withField("text", lit("")))
    cleaned_df = boilerplate.remove_boilerplate(
        wrapped_df, site="source", keep_first=True
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unwrap_documents(
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")),
        text=col("text"),
        n_chars=n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping each group's lowest id and all documents without words."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights cycling through 5, 2 and 1, null source last."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS, max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with their ids and sequence positions."""
    return packing.pack(queries.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new directory and reading it back for the next."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
