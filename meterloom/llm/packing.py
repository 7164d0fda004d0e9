"""Sequence packing for tokenized documents using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the histogram of piece lengths, so its size depends on the sequence length rather than
the corpus size. Each piece is then joined to the plan by its rank among pieces of the same length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from meterloom.functions.draws import uniform
from meterloom.llm.batches import (
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    configure_arrow_batch_size,
)
from meterloom.llm.documents import unwrap_documents, wrap_documents
from meterloom.llm.ordering import with_exclusive_running_sum
from meterloom.llm.tokens import ID_TYPE, encoder
from meterloom.session import fits_broadcast, materialize, create_small_dataframe

CAPACITY = 1024

_TOKENIZE_BATCH_BYTES = 3 * 1024**2


class Placement(NamedTuple):
    """Assignment of equal-length ``pieces``, from ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver. Null or empty
    text yields only ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TOKENIZE_BATCH_BYTES):
            token_ids, token_counts = encoder(tokenizer_json.value).encode(
                batch["text"]
            )
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(token_ids, np.cumsum(token_counts), end_id),
                token_counts + 1,
                capacity,
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(pieces: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``. All
    columns are materialized and shuffled once, so drop unused ones first. Every row, including duplicates, gets a
    unique, deterministic position. Existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input yields
    no rows.
    """
    spark = pieces.sparkSession
    helper_cols = col("length").cast("long").alias("length"), uniform(
        "doc_id", "start"
    ).alias("draw")
    wrapped_pieces = materialize(wrap_documents(pieces, *helper_cols))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(wrapped_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    placements = plan_placements(histogram, capacity)

    # Split each length's ranks into as many buckets as it has placements, so a piece joins to about two plan rows.
    placement_counts = Counter(placement.length for placement in placements)
    strides = {
        length: math.ceil(histogram[length] / count)
        for length, count in placement_counts.items()
    }
    plan_rows = [
        (bucket, *placement)
        for placement in placements
        for bucket in _rank_buckets(placement, strides[placement.length])
    ]
    plan_df = create_small_dataframe(
        spark,
        plan_rows,
        ", ".join(f"{name} long" for name in ("stretch", *Placement._fields)),
    )
    strides_df = create_small_dataframe(
        spark, strides.items(), "length long, stride long"
    )
    if fits_broadcast(len(plan_rows), 64):
        plan_df = broadcast(plan_df)
        strides_df = broadcast(strides_df)

    tiebreakers = [
        f"row.{name}"
        for name in ("doc_id", "start", "doc_tokens", "ids")
        if name in pieces.columns
    ]
    ranked = with_exclusive_running_sum(
        wrapped_pieces, "length", lit(1), "rank", tiebreakers
    ).join(strides_df, "length")
    relative_rank = col("rank") - col("first_rank")
    candidates = ranked.withColumn("stretch", expr("rank div stride")).join(
        plan_df, ["length", "stretch"]
    )
    return unwrap_documents(
        candidates.filter(relative_rank.between(0, col("pieces") - 1)),
        sequence_id=expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=col("first_offset")
        + relative_rank % col("per_sequence") * col("length"),
    )


def build_sequences(
    packed: DataFrame, *, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``n_tokens`` and piece start ``offsets``.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless the number of tokens is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    byte_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded_ids = rpad(
        token_ids, byte_length.cast("int"), lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest existing packs, creating new packs when none has room.

    Packs with the same pattern of lengths share one heap entry: (tokens used, first sequence id, pack count). Each
    step updates all packs in an entry at once, and each length adds at most three patterns.
    """
    pack_heap: list[tuple[int, int, int]] = []
    placements, next_sequence = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while (remaining := histogram[length] - rank) > 0:
            if pack_heap and pack_heap[0][0] + length <= capacity:
                (used_tokens, first_sequence, num_packs), per_sequence = (
                    heapq.heappop(pack_heap),
                    1,
                )
                if num_packs > remaining:
                    heapq.heappush(
                        pack_heap,
                        (
                            used_tokens,
                            first_sequence + remaining,
                            num_packs - remaining,
                        ),
                    )
                    num_packs = remaining
            else:
                per_sequence = min(capacity // length, remaining)
                used_tokens = 0
                first_sequence = next_sequence
                num_packs = remaining // per_sequence
                next_sequence += num_packs
            placements.append(
                Placement(
                    length,
                    rank,
                    num_packs * per_sequence,
                    first_sequence,
                    used_tokens,
                    per_sequence,
                )
            )
            heapq.heappush(
                pack_heap,
                (used_tokens + per_sequence * length, first_sequence, num_packs),
            )
            rank += num_packs * per_sequence
    return placements


def _rank_buckets(placement: Placement, stride: int) -> range:
    return range(
        placement.first_rank // stride,
        (placement.first_rank + placement.pieces - 1) // stride + 1,
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
    starts = concat_ranges(np.zeros_like(token_counts), pieces_per_doc) * capacity
    lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        starts,
        lengths,
        token_counts[doc_idx],
        token_bytes,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )
