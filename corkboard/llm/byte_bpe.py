"""Byte-level BPE encoding with character offsets, and lossless decoding to the original bytes."""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from corkboard.llm.batches import to_binary_array, to_byte_buffer, derive_columns, share
from corkboard.llm.columns import sanitize_text
from corkboard.llm.tokens import PACKED, Encoder

# Pre-tokenization pattern: contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids binary, starts binary, ends binary"
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def byte_to_unicode_table() -> list[str]:
    """Map each byte to its token character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = count(256)
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def _build_tokenizer(ranks: Mapping[bytes, int], pattern: str) -> Tokenizer:
    """Build a BPE tokenizer that merges any two tokens forming a third, prioritized by the merged token's rank."""
    byte_to_char = byte_to_unicode_table()
    vocabulary = {
        token.decode("latin-1").translate(byte_to_char): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), byte_level]
    )
    return tokenizer


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes. An extra final entry is the fallback for unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_to_unicode_table())
    }
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            id_to_bytes.get(token_id, _REPLACEMENT_BYTES)
            for token_id in range(max(id_to_bytes) + 2)
        ],
        pa.large_binary(),
    )


def _compute_character_offsets(
    texts: pa.Array, token_sizes: np.ndarray, offsets: np.ndarray
) -> list[pa.Array]:
    """Return each token's start and end in code points. A character split across tokens is covered by each one."""
    data, text_offsets = to_byte_buffer(texts)
    char_counts = np.zeros(len(data) + 1, PACKED)
    np.cumsum((data & 0xC0) != 0x80, dtype=PACKED, out=char_counts[1:])
    byte_ends = np.cumsum(token_sizes)
    text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(offsets))
    return [
        to_binary_array(
            char_counts[byte_ends - token_sizes + 1] - text_starts - 1, offsets
        ),
        to_binary_array(char_counts[byte_ends] - text_starts, offsets),
    ]


def _decode_packed_ids(token_bytes: pa.Array, packed_ids: pa.Array) -> pa.Array:
    data, row_offsets = to_byte_buffer(packed_ids)
    decoded, token_offsets = to_byte_buffer(
        token_bytes.take(np.minimum(data.view(PACKED), len(token_bytes) - 1))
    )
    return to_binary_array(decoded, token_offsets[row_offsets // PACKED.itemsize])


class ByteBpe:
    """Byte-level BPE tokenizer built from token ranks. Encoding and decoding are row-wise and need no shuffle."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._encoder = Encoder(
            _build_tokenizer(ranks, pattern), by_word=pattern == SPLIT_PATTERN
        )
        self._token_bytes = _token_bytes(self._encoder.tokenizer)
        self._token_sizes = np.diff(to_byte_buffer(self._token_bytes)[1])

    def _encode_batch(self, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = self._encoder.encode(texts)
        return [
            to_binary_array(ids, offsets),
            *_compute_character_offsets(texts, self._token_sizes.take(ids), offsets),
        ]

    def encode(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Tokenize each text, returning the ``keep`` columns, token ``ids``, and ``starts`` and ``ends`` offsets.

        All three are packed binary columns, and offsets are in code points. Null or empty text has no tokens, and
        special token strings are encoded as ordinary text. Each input row gives one output row, including duplicates.
        """
        broadcast_bpe = share(documents.sparkSession, self)
        return derive_columns(
            documents,
            keep,
            [sanitize_text()],
            lambda texts: broadcast_bpe.value._encode_batch(texts),
            _ENCODED_SCHEMA,
        )

    def decode(
        self, encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode the packed ``ids``, returning the ``keep`` columns, the ``decoded`` bytes and their ``text``.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids
        start or end mid-character, as a document chunk may, ``text`` shows U+FFFD while ``decoded`` keeps the partial
        bytes, so adjacent chunks can be concatenated. Unknown ids decode to U+FFFD; null is treated as empty.
        """
        broadcast_token_bytes = share(encoded_df.sparkSession, self._token_bytes)
        decoded_df = derive_columns(
            encoded_df,
            keep,
            [F.col("ids")],
            lambda ids: [_decode_packed_ids(broadcast_token_bytes.value, ids)],
            "decoded binary",
        )
        return decoded_df.withColumn("text", sanitize_text("decoded"))

    def round_trip(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``encode`` columns plus the bytes ``decoded`` from the ids, to check that encoding is lossless.

        Both steps run in one Python worker, which uses far less memory than chaining ``encode`` and ``decode``.
        """
        broadcast_bpe = share(documents.sparkSession, self)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, *offsets = broadcast_bpe.value._encode_batch(texts)
            return [
                ids,
                *offsets,
                _decode_packed_ids(broadcast_bpe.value._token_bytes, ids),
            ]

        return derive_columns(
            documents,
            keep,
            [sanitize_text()],
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, decoded binary",
        )
