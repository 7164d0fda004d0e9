"""Helpers for operators that process Arrow batches of text inside Spark tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1024**2
_BYTES_PER_ROW = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``distinct[index]`` gives them in order and ``counts`` is the word count per text."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Spark's default suits short rows. With long texts, each task would hold several copies of tens of megabytes
    off-heap. The setting cannot be restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``limit`` bytes of text each, to bound memory use. A text is never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes in its ``text`` column."""
    with one_allocator():
        for batch in batches:
            yield from (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"], limit)
            )


@contextmanager
def one_allocator() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, so each reuses the other's freed memory to lower peak usage."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace. A null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(row_indices, minlength=len(texts)),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
