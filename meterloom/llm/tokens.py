"""Tokenize batches of text with a ``tokenizers`` definition, encoding each distinct word only once."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterloom.llm.batches import sizes_to_offsets

ID_TYPE = np.dtype("<u4")

CACHE_BYTES = 32 * 1024**2

_WORDS_PER_BATCH = 2048
_CACHE_ENTRY_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "ids": pa.list_(pa.uint32())}
)


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode`` without special tokens, truncation or padding.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts are split at those
    boundaries and the words are looked up in a size-bounded cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._cache = _CACHE_ENTRY_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count per text. Null texts have no tokens."""
        text_bytes = (
            texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        data = b"".join(text_bytes)
        text_offsets = sizes_to_offsets(
            np.fromiter(map(len, text_bytes), np.int64, len(text_bytes))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _token_boundary_mask(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.flatten().to_numpy().astype(ID_TYPE, copy=False), np.diff(
            token_offsets
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any cache misses. ``words`` must be distinct."""
        word_indices = pc.index_in(self._cache["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            [new_words, pa.concat_arrays(list(self._encode_new(new_words)))],
            schema=_CACHE_ENTRY_SCHEMA,
        )
        ids = pa.concat_tables(
            [self._cache.filter(word_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()

        self._cache = (
            pa.concat_tables([self._cache, new_entries])
            if len(new_entries)
            else self._cache
        )
        while self._cache.nbytes > CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._cache = self._cache.slice(
                0, len(self._cache) * 3 // 4
            ).combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_new(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words in small batches to limit memory use, as each word's encoding takes about a kilobyte."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for batch in np.array_split(texts, len(texts) // _WORDS_PER_BATCH + 1):
            encodings = self._tokenizer.encode_batch_fast(
                batch.tolist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings],
                _CACHE_ENTRY_SCHEMA.field("ids").type,
            )


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_boundary_token = any(
        token["lstrip"]
        or token["rstrip"]
        or not set(token["content"]).isdisjoint(" \n.,")
        for token in definition.get("added_tokens", [])
    )
    return is_byte_level and not (
        pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
        or has_cross_boundary_token
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking the bytes that are guaranteed to start a token.

    A token starts at a space or line feed after a visible character, and at a period or comma after a letter. Only
    ASCII and two-byte characters are recognised; a missed boundary slows encoding but does not change the token ids.
    """
    current_byte = data[2:]
    prev_byte = data[1:-1]
    lead_byte = data[:-2]
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    prev_lower = prev_byte | 0x20
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z")) | (
        lead_byte == 0xC3
    ) & (prev_lower != 0xB7)
    is_space = (current_byte == ord(" ")) | (current_byte == ord("\n"))
    is_punctuation = (current_byte == ord(".")) | (current_byte == ord(","))
    return is_space & after_visible | is_punctuation & after_letter
