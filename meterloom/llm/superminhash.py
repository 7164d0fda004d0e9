"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterloom.llm.batches import sizes_to_offsets, hash_values, split_words

SIGNATURE_SIZE = 256

_UNSET = np.iinfo(np.int64).max
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``width``-word shingle hashes, sorted within each text, and the shingle count per text.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = len(words.index)
    offsets = sizes_to_offsets(words.counts)
    word_hashes = np.append(
        hash_values(words.distinct)[words.index], np.zeros(width, np.uint64)
    )
    words_left = np.repeat(offsets[1:], words.counts) - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for i in range(width):
        shingles *= np.uint64(_MIX_1)
        shingles += word_hashes[i : i + n_words] * (words_left > i)
    is_start = words_left >= width
    is_start[offsets[:-1][words.counts > 0]] = True

    shingles = shingles[is_start]
    counts = np.where(
        words.counts >= width, words.counts - width + 1, np.minimum(words.counts, 1)
    )
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    text_ids = np.repeat(np.arange(len(texts)), counts)
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = (shingles[1:] != shingles[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    return shingles[is_first_occurrence], np.bincount(
        text_ids[is_first_occurrence], minlength=len(texts)
    )


def compute_signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return ``SIGNATURE_SIZE`` values per set. Sets are consecutive slices of ``elements`` with lengths ``sizes``.

    Each element seeds a Fisher-Yates shuffle of the slots and gives the slot at rank ``j`` a hash value of ``j`` plus
    a fraction; each slot keeps its minimum. Because an element uses each rank only once, slots are negatively
    correlated, which lowers the variance. All elements are processed rank by rank, and a set stops early once all its
    slots are filled, since later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sizes), SIGNATURE_SIZE), _UNSET)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_incomplete = sizes > 0
    for rank in range(SIGNATURE_SIZE):
        swap_indices, hashes = draw_shuffle_step(elements, rank)
        if rank == 0:
            slots = swap_indices
        else:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(signatures.ravel(), set_ids * SIGNATURE_SIZE + slots, hashes)

        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _UNSET
        is_active = is_incomplete[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank == 0:
            # Large sets are already complete, so permutations are only allocated for elements of small sets.
            row_offsets = np.arange(len(elements)) * SIGNATURE_SIZE
            permutations = np.tile(
                np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(elements)
            )
            permutations[row_offsets + swap_indices[is_active]] = 0
        else:
            row_offsets = row_offsets[is_active]
    return signatures


def draw_shuffle_step(elements: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index for ``rank``, and its hash (``rank`` plus a 32-bit fraction)."""
    bits = elements + np.uint64((rank + 1) * _GOLDEN % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(_MIX_1)
    bits = (bits ^ (bits >> 27)) * np.uint64(_MIX_2)
    bits ^= bits >> 31
    swap_indices = rank + ((bits >> 32) * (SIGNATURE_SIZE - rank) >> 32)
    return swap_indices.view(np.int64), (bits & 0xFFFFFFFF | rank << 32).view(np.int64)


def choose_rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    valid_band_sizes = (
        rows
        for rows in range(1, SIGNATURE_SIZE + 1)
        if (1 - similarity**rows) ** (SIGNATURE_SIZE // rows) <= miss_rate
    )
    return max(valid_band_sizes, default=1)


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return the LSH bucket keys of each signature, hashing each band's index with its ``rows_per_band`` values."""
    n_bands = SIGNATURE_SIZE // rows_per_band
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(rows_per_band):
        keys = keys * np.uint64(_MIX_2) + signatures[
            :, row : n_bands * rows_per_band : rows_per_band
        ].astype(np.uint64)
    return keys.view(np.int64)
