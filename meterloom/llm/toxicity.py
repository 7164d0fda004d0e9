"""Telling toxic text from ordinary text by which of two Zstandard dictionaries compresses it better.

A window's *gain* is its compressed length under the ordinary dictionary less that under the toxic one. A document is
toxic if its best window gains enough, which finds one abusive passage in a long text, or if its gain per word does.

Two choices make the gain sharp. Text is compressed as fixed-width codes of each word and its stem, so that a short
insult saves as much as a long one and chance overlaps of letters save nothing. And each dictionary is filled with the
terms that set its class apart: Zstandard's own trainer picks what is frequent, which both classes share.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    lit,
    octet_length,
)

from meterloom.functions.draws import random_bucket, uniform
from meterloom.llm.batches import (
    sizes_to_offsets,
    hash_values,
    split_batches,
    release_memory,
    slice_by_bytes,
    split_words,
    configure_arrow_batch_size,
)
from meterloom.llm.documents import unwrap_documents, wrap_documents
from meterloom.operators.lookup import lookup_join
from meterloom.session import materialize

WINDOW_WORDS = 96

_STEM_BYTES = 6
_FOLDS = 3
_NUM_COMMON_TERMS = 512
_NUM_DISCRIMINATIVE_TERMS = 4096
# A term tells for a class if its rate there is so many times that in the other, with this likelihood-ratio statistic.
_MIN_RATE_RATIO = 8
_MIN_EVIDENCE = 15
# Added to a document's words, so that a single hit in a few words is no extreme rate.
_PRIOR_WORDS = 20
_RATE_STEP = 0.005
_BYTES_PER_WORD = 16
# Words end at ASCII other than letters and digits, and at the punctuation of Latin-1 and of Unicode's general block.
_TYPOGRAPHIC_MARKS = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}]"
_TO_WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Every window starts with a run that compresses well. Otherwise Zstandard stores a window that gains little as it
# is, which hides the gain. The same run ends it, since the last bytes of a block are never matched.
_PADDING = b"\t" * 64


class Dictionaries(NamedTuple):
    """The content of the two raw Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the gains at which a document counts as toxic, and how fast the score rises around them."""

    dictionaries: Dictionaries
    peak_threshold: float
    rate_threshold: float
    steepness: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = 2000,
    sample_bytes: int = 6_000_000,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    Each dictionary is trained on a sample of its class: whole texts, at most ``sample_docs`` of them with at most
    ``sample_bytes`` together. The thresholds are then calibrated on all labelled documents, each measured with
    dictionaries that were trained without it and without its exact copies.

    Null labels, ids and texts are ignored, and a document with both labels is toxic. Unless both classes occur, the
    model finds nothing toxic.
    """
    configure_arrow_batch_size(docs.sparkSession)
    known = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    known = materialize(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
    texts = docs.filter(col("text").isNotNull()).select("doc_id", "text")
    fold = random_bucket("text", _FOLDS).alias("fold")

    sample = (
        _sample_per_class(texts, known, sample_docs, sample_bytes)
        .select("text", "toxic", fold)
        .toArrow()
        .sort_by("text")
    )
    classes = [
        _count_terms(sample.filter(pc.field("toxic") == label)) for label in (0, 1)
    ]
    *without_fold, of_all = (
        _build_dictionaries(classes, left_out) for left_out in range(_FOLDS + 1)
    )
    release_memory()

    labelled = lookup_join(texts, known, ["doc_id"], spread_by="text", how="inner")
    measured = labelled.select("text", "toxic", fold).mapInArrow(
        partial(_compute_gains_by_fold, without_fold),
        "toxic int, peak_gain int, gain_rate double",
    )
    # A word gains at most its own bytes, so this grid is bounded whatever the number of labels.
    steps = greatest(floor(col("gain_rate") / _RATE_STEP), lit(0))
    cells = (
        measured.groupBy(greatest("peak_gain", lit(0)), steps, "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(of_all, *_calibrate(np.array(cells, np.int64).reshape(-1, 4)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``score`` (0 to 1; toxic from 0.5), ``peak_gain`` (bytes) and ``gain_rate`` (per word).

    The score depends on the text alone, and every window of it is measured. A null or empty text gains nothing and
    scores below 0.5. Every row is returned, repeated ones with equal scores. Columns of these names are replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("peak_gain int, gain_rate double")
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(model.dictionaries)
        yield from (_compute_compression_gains(batch, compressors) for batch in texts)
        release_memory()

    # Declared non-deterministic, the function is not run a second time for a filter on its result.
    rows = wrap_documents(docs, measure.asNondeterministic()("text").alias("gains"))
    peak = col("gains.peak_gain")
    rate = col("gains.gain_rate")
    excess = greatest(peak / model.peak_threshold, rate / model.rate_threshold) - 1
    return unwrap_documents(
        rows,
        score=1 / (1 + exp(-model.steepness * excess)),
        peak_gain=peak,
        gain_rate=rate,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, null and empty texts among them, with their columns unchanged."""
    return unwrap_documents(
        score_toxicity(wrap_documents(docs, col("text")), model).filter(
            col("score") < 0.5
        )
    )


def _sample_per_class(
    texts: DataFrame, known: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Of each class the first documents by a hash of their ids, as far as they fit both bounds."""
    drawn = known.withColumn("draw", uniform("doc_id"))
    ordinary, toxic = (
        drawn.filter(col("toxic") == label).orderBy("draw").limit(max_docs)
        for label in (0, 1)
    )
    chosen = texts.join(broadcast(ordinary.union(toxic)), "doc_id")
    chosen = materialize(
        chosen.groupBy("doc_id", "toxic", "draw").agg(F.min("text").alias("text"))
    )
    room, too_long = [max_bytes, max_bytes], []
    for draw, label, size in sorted(
        chosen.select("draw", "toxic", octet_length("text")).collect()
    ):
        if size <= room[label]:
            room[label] -= size
        else:
            too_long.append(draw)
    return chosen.filter(~col("draw").isin(too_long))


def _encode_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the stem and the whole of every word, a row per word, and the number of words in each text."""
    plain = pc.replace_substring_regex(texts.fill_null(""), _TYPOGRAPHIC_MARKS, " ")
    lowered = (
        pc.utf8_lower(plain).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    words = split_words(
        pa.array(
            [text.translate(_TO_WORD_BYTES) for text in lowered], pa.large_string()
        )
    )
    codes = np.column_stack(
        [
            ~hash_values(pc.binary_slice(words.distinct, 0, _STEM_BYTES)),
            hash_values(words.distinct),
        ]
    )
    return codes.take(words.index, axis=0), words.counts


def _count_terms(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms, and their counts in a row for each fold that is left out and a last row for all folds.

    A term counts by its distinct neighbours, on the side where it has fewer, so a copied passage counts only once.
    """
    texts = sample["text"].combine_chunks()
    coded, words = map(
        np.concatenate,
        zip(
            *(
                _encode_terms(texts[rows])
                for rows in slice_by_bytes(texts) or [slice(0)]
            )
        ),
    )
    terms = np.unique_counts(coded).values
    numbers = np.searchsorted(terms, coded)
    folds = np.repeat(sample["fold"].to_numpy().astype(np.int8), words)

    def neighbours(side: int, left_out: int) -> np.ndarray:
        pairs = (numbers * len(terms) + np.roll(numbers[:, 1:], side))[
            folds != left_out
        ].ravel()
        pairs.sort()
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] // max(len(terms), 1),
            minlength=len(terms),
        )

    return terms, np.array(
        [
            np.minimum(neighbours(1, fold), neighbours(-1, fold))
            for fold in range(_FOLDS + 1)
        ]
    )


def _build_dictionaries(
    classes: Sequence[tuple[np.ndarray, np.ndarray]], left_out: int
) -> Dictionaries:
    """Each class's telling terms, followed by the terms that are common in both."""
    terms = np.union1d(classes[0][0], classes[1][0])
    counts = np.zeros((2, len(terms)))
    for row, (class_terms, class_counts) in zip(counts, classes):
        row[np.searchsorted(terms, class_terms)] = class_counts[left_out]
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.maximum(counts.sum(axis=0), 1) * totals / totals.sum()
    evidence = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    telling = (counts / totals > _MIN_RATE_RATIO * (counts / totals)[::-1]) & (
        evidence > _MIN_EVIDENCE
    )

    def best(among: np.ndarray, merit: np.ndarray, limit: int) -> bytes:
        chosen = terms[among][np.argsort(merit[among], kind="stable")[-limit:]]
        return chosen.tobytes().rjust(limit * terms.itemsize, b"\0")

    common = best(~telling.any(axis=0), counts.min(axis=0), _NUM_COMMON_TERMS)
    return Dictionaries(
        *(
            _PADDING
            + best(own, evidence, _NUM_DISCRIMINATIVE_TERMS)
            + common
            + _PADDING
            for own in telling
        )
    )


def _build_compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=7,
        target_length=1,
        window_log=17,
        hash_log=17,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=settings)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
        )
    return compressors


def _compute_compression_gains(
    texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor]
) -> pa.StructArray:
    as_ordinary, as_toxic = (compressor.compress for compressor in compressors)
    step = WINDOW_WORDS * _BYTES_PER_WORD
    peaks, rates = [], []
    for rows in slice_by_bytes(texts):
        terms, counts = _encode_terms(texts[rows])
        for first, count in zip(sizes_to_offsets(counts).tolist(), counts.tolist()):
            coded = terms[first : first + count].tobytes()
            windows = (
                _PADDING + coded[start : start + step] + _PADDING
                for start in range(0, len(coded), step)
            )
            gains = [
                len(as_ordinary(window)) - len(as_toxic(window)) for window in windows
            ]
            peaks.append(max(gains, default=0))
            rates.append(sum(gains) / (count + _PRIOR_WORDS))
    columns = pa.array(peaks, pa.int32()), pa.array(rates, pa.float64())
    return pa.StructArray.from_arrays(columns, ["peak_gain", "gain_rate"])


def _compute_gains_by_fold(
    folds: Sequence[Dictionaries], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressors = [_build_compressors(dictionaries) for dictionaries in folds]
    for batch in split_batches(batches):
        for fold, pair in enumerate(compressors):
            rows = batch.filter(pc.equal(batch["fold"], fold))
            yield pa.RecordBatch.from_struct_array(
                _compute_compression_gains(rows["text"], pair)
            ).add_column(0, "toxic", rows["toxic"])


def _calibrate(cells: np.ndarray) -> tuple[float, float, float]:
    """From counts by peak gain, rate step and label: the thresholds with the fewest errors, and the best steepness."""
    peaks, steps, toxic, counts = cells.T
    if len(set(toxic)) < 2:
        return math.inf, math.inf, 1.0
    surplus = np.zeros((peaks.max() + 1, steps.max() + 1), np.int64)
    np.add.at(surplus, (peaks, steps), np.where(toxic, counts, -counts))
    # Up to a constant, the errors of passing all documents up to a peak and a step are the toxic surplus among them.
    errors = surplus.cumsum(axis=0).cumsum(axis=1)
    # Of equally good pairs, take those whose thresholds also do best alone, and of these the middle one, which leaves
    # the widest margin to both classes.
    alone = np.where(errors == errors.min(), errors[:, -1:] + errors[-1], np.inf)
    best = np.argwhere(alone == alone.min()) + 1
    best = best[best[:, 0] == best[len(best) // 2, 0]]
    peak, step = best[len(best) // 2]

    margins = (np.maximum(peaks / peak, steps / step) - 1) * np.where(toxic, 1, -1)
    steepness = min(
        np.geomspace(0.5, 8, 17),
        key=lambda slope: counts @ np.logaddexp(0, -slope * margins),
    )
    return float(peak), float(step * _RATE_STEP), float(steepness)
