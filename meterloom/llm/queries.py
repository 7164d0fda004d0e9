"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from meterloom.llm import (
    boilerplate,
    collision_search,
    hamming_search,
    licenses,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    secret_scan,
    toxicity,
)
from meterloom.sources.tables import table_path

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
PSEUDONYM_KEY_SETTING = "spark.meterloom.pseudonym.secret"

_DEMO_KEY = "a public key for trials only"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def secrets_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document, treating each source as an owner and each (source, lang) as a repository."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read(spark, data_dir, "documents")
    return secret_scan.scan_secrets(
        docs, owner="source", repository="lang", whole_assignments=True
    ).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        sha2(format_spans(filter_secrets("kind", *secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        array_join("secrets.verdict", ",").alias("verdicts"),
        *(
            size(filter_secrets("verdict", v)).cast("long").alias(f"n_{v}")
            for v in ("owner_specific", "widely_copied")
        ),
    )


def euclidean_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of every hundredth embedding, with Euclidean distance as ``score``."""
    vectors_df = read(spark, data_dir, "embeddings")
    neighbours_df = collision_search.nearest_neighbours(
        vectors_df, _sample_query_vectors(vectors_df), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        docs.select("doc_id", "text"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "peak_gain",
        "gain_rate",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.train(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return near_duplicates.near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, min_percent=85
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence and Dice coefficient (null if none), plus all detected licence names."""
    primary_license = get("licenses", 0)
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        primary_license["license"].alias("license"),
        primary_license["dice"].alias("dice"),
        size("licenses").alias("n_licenses"),
        array_join("licenses.license", ",").alias("licenses"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions, with checksums instead of ids."""
    return packing.pack(
        token_pieces(read(spark, data_dir, "documents"), tokenizer_dir).drop("ids")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return chunks of byte-level token ids, each with its CRC-32. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    chunks_df = packing.chunk_documents(docs, tokenizer_file)
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact ten nearest neighbours of every hundredth embedding by Hamming distance between sign bits."""
    codes_df = read(spark, data_dir, "embeddings").select(
        "vec_id", hamming_search.sign_code("embedding").alias("code")
    )
    return hamming_search.nearest_codes(codes_df, _sample_query_vectors(codes_df), k=10)


HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([CAST(x > 0 AS INT) FOR x IN embedding], '') AS code
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(hamming(q.code, c.code) AS INT) AS distance
    FROM codes q JOIN codes c ON length(q.code) = length(c.code) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS INT) AS rank,
       vec_id, distance
FROM pairs
QUALIFY rank <= 10
"""


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements, using the key from the session config."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    return pseudonyms.pseudonymize(
        read(spark, data_dir, "documents").select("doc_id", "text"), key or _DEMO_KEY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document (``taken``), cycling source weights 5, 2, 1 with at most three epochs."""
    plan_df = mixing.plan_mix(
        read(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and count the lines removed from each document."""
    cleaned_df = boilerplate.remove_boilerplate(
        read(spark, data_dir, "documents"), site="source"
    )
    return cleaned_df.select("doc_id", "text", "n_removed")


WITHOUT_BOILERPLATE_SQL = f"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, source, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
), judged AS (
    SELECT doc_id, place, line, trim(line, ' ' || chr(9) || chr(13)) AS content,
           content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= {boilerplate.MIN_SITES} AS goes
    FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS n_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, CAST(coalesce(n_removed, 0) AS INT) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def _sample_query_vectors(df: DataFrame) -> DataFrame:
    return df.filter(col("vec_id") % 100 == 0)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
