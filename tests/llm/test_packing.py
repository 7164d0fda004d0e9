import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterloom.llm import packing, queries, tokens
from meterloom.session import SHUFFLE_PARTITIONS_CONF, setting, create_small_dataframe
from tests.llm.support import make_documents, prose, with_conflicting_columns
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZ7.,!×÷éß中😀\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Tokenizer, tokens.Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), tokens.Encoder(tokenizer_json)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=8,
    )
)
def test_cached_encoder_matches_tokenizer(both_encoders, texts):
    tokenizer, cached_encoder = both_encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, counts = cached_encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


def test_full_cache_does_not_change_token_ids(both_encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    tokenizer, cached_encoder = both_encoders
    for text in (prose(300, seed) for seed in range(5)):
        assert (
            cached_encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_matches_naive_worst_fit_decreasing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        expected.sort()
        if expected and expected[0] + length <= 32:
            expected[0] += length
        else:
            expected.append(length)

    sequence_lengths, ranks = Counter(), Counter()
    for (
        length,
        first_rank,
        num_chunks,
        first_sequence,
        first_offset,
        chunks_per_sequence,
    ) in packing.plan_placements(histogram, 32):
        assert first_rank == ranks[length]
        ranks[length] += num_chunks
        for sequence_id in range(
            first_sequence, first_sequence + num_chunks // chunks_per_sequence
        ):
            assert sequence_lengths[sequence_id] == first_offset
            sequence_lengths[sequence_id] += chunks_per_sequence * length
    assert ranks == histogram and sorted(sequence_lengths.values()) == sorted(expected)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            packing.plan_placements(
                {length: 10**13 // (length + 200) for length in range(1, 1025)}, 1024
            )
        )
        < 50_000
    )


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, tokenizer_file):
    rows = [
        (1, None, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(30_000, 4)),
    ]
    rows += [(10 + i, "the same short text") for i in range(200)]
    chunks = packing.chunk_documents(
        with_conflicting_columns(make_documents(spark, rows), "ids"),
        tokenizer_file,
        capacity=48,
    )
    packed = packing.pack(
        with_conflicting_columns(chunks, "rank", "offset"), capacity=48
    )

    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed, capacity=48, pad_id=7).collect()
    }

    placements = packed.collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenized_docs = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    ]
    sequence_tokens = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    assert_same_rows(
        [
            (
                p.doc_id,
                p.start,
                p.doc_tokens,
                sequence_tokens[p.sequence_id][p.offset : p.offset + p.length],
            )
            for p in placements
        ],
        [
            (i, start, len(ids), ids[start : start + 48])
            for i, ids in tokenized_docs
            for start in range(0, len(ids), 48)
        ],
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(len(set(row.offsets)) for row in sequences.values()) == len(placements)
    for sequence_id, row in sequences.items():
        assert sequence_tokens[sequence_id][row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (48 - row.n_tokens)
        )


def test_packing_is_contiguous_and_independent_of_partition_count(
    spark, corpus, tokenizer_file
):
    texts = dict(
        queries.read(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }

    chunks = queries.packed_pieces(spark, corpus).collect()

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
    with setting(spark, SHUFFLE_PARTITIONS_CONF, "3"):
        assert_same_rows(queries.packed_pieces(spark, corpus), chunks)


def test_empty_input_produces_no_chunks(spark, tokenizer_file):
    assert packing.pack(
        packing.chunk_documents(make_documents(spark, []), tokenizer_file)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 1024"):
        packing.pack(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, start long, length long"
            )
        )
