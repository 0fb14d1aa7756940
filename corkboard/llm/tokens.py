"""Tokenization of Arrow batches of text.

Token ids are stored packed, as a binary value of little-endian unsigned 32-bit integers. Read them with
``numpy.frombuffer(value, "<u4")`` in training code, or with ``unpack_array`` in a query.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corkboard.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer
from corkboard.llm.words import is_space, hash_byte_ranges

PACKED = np.dtype("<u4")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_BEGINS_WORD = np.array(
    [byte > 32 and byte not in _WIDE_SPACE_LEADS for byte in range(256)]
)

_WORDS_PER_CALL = 1024
_MEMORY_SLOTS = 1 << 22


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed_length(packed: Column | str) -> Column:
    """Return the number of integers in a packed value."""
    return (F.octet_length(packed) / PACKED.itemsize).cast("bigint")


def unpack_array(packed: Column | str) -> Column:
    """Decode a packed value into an array of integers."""
    big_endian = F.regexp_replace(F.hex(packed), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_values = F.regexp_extract_all(big_endian, F.lit(".{8}"), 0)
    return F.transform(
        hex_values, lambda hex_value: F.conv(hex_value, 16, 10).cast("bigint")
    )


class _WordCache:
    """Caches packed token ids by word, in flat arrays of at most ``max_bytes`` indexed by a fixed-size hash table.

    Each slot keeps the first word that hashes to it and is never evicted. Lookups compare the word's bytes, so a
    hash collision is just a cache miss.
    """

    def __init__(self, max_bytes: int):
        self._room = max_bytes
        self._entry_in_slot = np.zeros(_MEMORY_SLOTS, np.int32)
        # Unused slots point to entry 0, the empty word, which has no token ids.
        self._words = self._ids = pa.array([b""], pa.binary())

    def look_up(
        self, unique_words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of ``unique_words``, calling ``encode`` for cache misses."""
        data, offsets = to_byte_buffer(unique_words)
        slots = hash_byte_ranges(data, offsets[:-1], offsets[1:]) % len(
            self._entry_in_slot
        )
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(entries), unique_words)
        new_words = unique_words.filter(is_miss)
        new_ids = encode(new_words)
        self._keep(slots[is_miss.to_numpy(zero_copy_only=False)], new_words, new_ids)
        return pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

    def _keep(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        sizes = pc.binary_length(words).to_numpy() + pc.binary_length(ids).to_numpy()
        to_insert = np.flatnonzero(
            (self._entry_in_slot[slots] == 0) & (sizes <= self._room)
        )
        to_insert = to_insert[np.cumsum(sizes[to_insert]) <= self._room]
        if len(to_insert):
            self._room -= int(sizes[to_insert].sum())
            self._entry_in_slot[slots[to_insert]] = len(self._words) + np.arange(
                len(to_insert)
            )
            self._words = pa.concat_arrays([self._words, words.take(to_insert)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_insert)])


class Encoder:
    """Encodes texts with a ``tokenizers`` model, without special tokens.

    With ``by_word``, texts are split before the whitespace that precedes a word and each distinct word is encoded
    once, which is several times faster. The ids are unchanged for any tokenizer that pre-tokenizes at the same
    boundaries, as word-level and byte-level BPE do; disable it for one that merges across spaces. The first
    ``remembered_bytes`` of words and ids, which tend to include the frequent words, are cached for later batches.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        by_word: bool = True,
        remembered_bytes: int = 16 << 20,
    ):
        self.tokenizer = tokenizer
        self.by_word = by_word
        self._room = remembered_bytes if by_word else 0

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self._room)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            spaces = np.flatnonzero(is_space(data[:-1]))
            is_boundary[spaces] = _BEGINS_WORD[data[spaces + 1]]
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed, packed_offsets = to_byte_buffer(
            self._memory.look_up(words.dictionary, self._encode_each).take(
                words.indices
            )
        )
        return (
            packed.view(PACKED),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // PACKED.itemsize,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                to_binary_array(
                    np.array(encoding.ids, PACKED), lengths_to_offsets(lengths)
                )
            )
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()
