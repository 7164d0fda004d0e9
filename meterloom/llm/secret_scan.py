"""Detect credentials and classify them by how many repositories and owners in the corpus share each value.

A value published by many unrelated owners is treated as a documentation example. A high-entropy value published by
a single owner, in any number of repositories, is probably a live credential.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterloom.llm.batches import split_batches, configure_arrow_batch_size
from meterloom.llm.documents import text_key, unwrap_documents, wrap_documents
from meterloom.operators.lookup import lookup_join
from meterloom.session import materialize


class Rule(NamedTuple):
    """A detection rule. Its last capture group (or whole match) is a candidate if at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
# Broader patterns. Their matches are reported only if not classified as examples or placeholders.
EXTENDED_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s]*)",
        64,
    ),
    Rule(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        20,
    ),
    Rule("bearer", r"\b[Bb]earer +([A-Za-z0-9+/_.=-]+)", 20),
    Rule("url", r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    Rule("random", r"[A-Za-z0-9+_]{32,}={0,2}", 32),
)
RULES = BASE_RULES + EXTENDED_RULES
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

_ANY_RULE_PATTERN = "|".join(f"(?:{rule.pattern})" for rule in RULES)
_COMPILED_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
# Substrings that commonly mark a value as a placeholder.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|1234567",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.75
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "rule": pa.int32(),
        "end": pa.int32(),
        "secret": pa.binary(),
        "looks_live": pa.bool_(),
    }
)
_CANDIDATE_SCHEMA = "start int, rule int, end int, secret binary, looks_live boolean"


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str | Column = "source",
    repository: str | Column = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column: an array of (kind, start, end, owners, repositories, verdict) structs.

    Offsets are in code points and ``end`` is exclusive. Findings are sorted by start, then by order in ``RULES``.
    ``owners`` and ``repositories`` are exact distinct counts for the value across all of ``docs``. The verdict is:

    - ``widely_copied`` with at least ``example_owners`` owners, or ``example_repositories`` across multiple owners;
    - otherwise ``placeholder`` if the value does not look random;
    - otherwise ``owner_specific`` for a single owner, or ``shared`` for more than one.

    ``BASE_RULES`` matches are always reported. ``EXTENDED_RULES`` matches are reported only with one of the last two
    verdicts and no overlap with an earlier rule's match. Values leave the scanning task only as SHA-256 hashes.

    A span covers the value. With ``whole_assignments``, an ``assign`` span covers the whole match, including the
    keyword; counting and classification still use only the value.

    All input rows are returned. Null and empty texts have no secrets, and long texts are not truncated. Null counts as
    one owner or repository. Duplicate rows get identical findings and do not inflate the counts. An existing
    ``secrets`` column is overwritten.
    """
    configure_arrow_batch_size(docs.sparkSession)
    ownership_cols = xxhash64(owner).alias("owner"), xxhash64(repository).alias(
        "repository"
    )
    texts_df = docs.select(text_key(), *ownership_cols, "text")
    scan = partial(_scan_batches, whole_assignments=whole_assignments)
    candidates_df = materialize(
        texts_df.mapInArrow(
            scan, f"{texts_df.drop('text').schema.toDDL()}, {_CANDIDATE_SCHEMA}"
        )
    )
    per_owner_df = candidates_df.groupBy("secret", "owner").agg(
        count_distinct("repository").alias("repositories")
    )
    counts_df = per_owner_df.groupBy("secret").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )

    owners = col("owners")
    repositories = col("repositories")
    verdict = (
        when(
            (owners >= example_owners)
            | (owners > 1) & (repositories >= example_repositories),
            "widely_copied",
        )
        .when(~col("looks_live"), "placeholder")
        .when(owners == 1, "owner_specific")
        .otherwise("shared")
    )
    # Most values occur in only one repository, so omit them from the lookup and default their counts to 1.
    classified_df = lookup_join(
        candidates_df,
        counts_df.filter(repositories > 1),
        ["secret"],
        spread_by="key",
        row_bytes=96,
    )
    classified_df = classified_df.fillna(1, ["owners", "repositories"]).withColumn(
        "verdict", verdict
    )
    reported_df = classified_df.filter(
        (col("rule") < len(BASE_RULES))
        | col("verdict").isin("owner_specific", "shared")
    )

    kind = lit([rule.kind for rule in RULES])[col("rule")].alias("kind")
    finding = struct(kind, "start", "end", "owners", "repositories", "verdict").alias(
        "finding"
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule", finding)))
    findings_df = reported_df.groupBy("key").agg(
        sorted_findings["finding"].alias("secrets")
    )
    return unwrap_documents(
        wrap_documents(docs, text_key()).join(findings_df, "key", "left"),
        secrets=coalesce("secrets", array()),
    )


def is_likely_secret(value: str) -> bool:
    """Check for at least two character classes (digit, upper, lower), sufficient entropy and no placeholder text."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    n_char_classes = sum(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.isupper, str.islower)
    )
    return (
        n_char_classes >= 2
        and entropy >= _MIN_ENTROPY_BITS_PER_CHAR
        and not _PLACEHOLDER.search(value)
    )


def _find_candidates(text: str, whole_assignments: bool) -> Iterator[tuple]:
    matched_mask = bytearray(len(text))
    for rule_idx, (rule, pattern) in enumerate(zip(RULES, _COMPILED_PATTERNS)):
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            value = text[start:end]
            if len(value) < rule.min_length:
                continue
            # Skip extended-rule matches that overlap an earlier match, and "random" matches that are just long words.
            if rule in EXTENDED_RULES and (
                any(matched_mask[start:end])
                or rule.kind == "random"
                and value.isalpha()
            ):
                continue
            matched_mask[start:end] = b"\1" * len(value)
            if whole_assignments and rule.kind == "assign":
                start = match.start()
            yield start, rule_idx, end, hashlib.sha256(
                value.encode()
            ).digest(), is_likely_secret(value)


def _scan_batches(
    batches: Iterable[pa.RecordBatch], whole_assignments: bool
) -> Iterator[pa.RecordBatch]:
    # Prefilter in Arrow, which tests all rules in one linear pass, so Python only scans texts that have a match.
    filtered_batches = (
        batch.filter(pc.match_substring_regex(batch["text"], _ANY_RULE_PATTERN))
        for batch in batches
    )
    for batch in split_batches(filtered_batches):
        texts = batch["text"].to_pylist()
        candidates = pa.array(
            [list(_find_candidates(text, whole_assignments)) for text in texts],
            pa.list_(_CANDIDATE_TYPE),
        )
        doc_metadata = batch.drop_columns(["text"]).take(
            pc.list_parent_indices(candidates)
        )
        columns = [*doc_metadata.columns, *candidates.flatten().flatten()]
        yield pa.record_batch(
            columns, names=[*doc_metadata.schema.names, *_CANDIDATE_TYPE.names]
        )
