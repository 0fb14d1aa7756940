"""Vectorized word tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from corkboard.llm.batches import to_byte_buffer

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Hashing is vectorized, eight bytes per step. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window in ``log(window_size)`` steps. ``combine`` may receive overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of every window of ``window_size`` consecutive hashes."""
    return sliding_reduce(
        hashes, window_size, lambda left, right: mix64(left * _GOLDEN + right)
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range ``data[start:end]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes + lengths.view(np.uint64) * _GOLDEN)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        digest = blake2b(data[starts[index] : ends[index]], digest_size=8).digest()
        hashes[index] = int.from_bytes(digest)
    return hashes


class WordIndex:
    """Word offsets into ``data``, the concatenated bytes of ``texts``.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and has
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_byte_buffer(texts)
        space_mask = is_space(self.data)
        is_boundary = np.ones(len(space_mask) + 1, bool)
        np.not_equal(space_mask[1:], space_mask[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & ~space_mask)
        self.ends = np.flatnonzero(is_boundary[1:] & ~space_mask) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the indices of words that start an n-gram of ``ngram_size`` words within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + ngram_size
            <= np.repeat(self.first[1:], self.counts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)
