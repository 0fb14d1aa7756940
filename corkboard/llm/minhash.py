"""Shingle sets, MinHash signatures, and the sequential Bayesian test of Satuluri and Parthasarathy (2012)."""

from __future__ import annotations

from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from corkboard.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer
from corkboard.llm.words import WordIndex, mix64, rolling_hashes

NUM_HASHES = 256

# Store only the low bits of each MinHash value. Collisions are rare and can only add false positive candidates.
SIGNATURE_DTYPE = np.dtype("<u2")

_HASHES_PER_PRUNING_STEP = 32

# Size of the parity bitmap, in which each shingle flips one bit.
_PARITY_BITS = 4096


def _max_band_size(threshold: float, miss_probability: float) -> int:
    """Return the largest LSH band size that satisfies ``miss_probability``, which minimizes false positives."""
    valid_sizes = [
        rows
        for rows in range(1, NUM_HASHES + 1)
        if (1 - threshold**rows) ** (NUM_HASHES // rows) <= miss_probability
    ]
    if not valid_sizes:
        raise ValueError(
            f"{NUM_HASHES} hashes can't reach that miss probability at so low a threshold"
        )
    return max(valid_sizes)


def _min_matches(n: int, threshold: float, miss_probability: float) -> int:
    """Return the minimum number of matches in ``n`` hashes for a pair to plausibly reach the threshold.

    With a uniform prior, the posterior similarity after ``m`` matches is Beta(m + 1, n - m + 1). Its mass above
    the threshold equals the probability of at most ``m`` successes in ``n + 1`` trials.
    """
    tail_masses = accumulate(
        comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m) for m in range(n)
    )
    return sum(mass < miss_probability for mass in tail_masses)


class SimilarityConfig:
    """Near-duplicate criterion: the Jaccard similarity of two lowercased texts' shingle sets reaches ``threshold``.

    A shingle is ``shingle_words`` consecutive words, or the whole text if it is shorter. The false negative rate
    is about ``miss_probability`` at the threshold, split evenly between banding and pruning, and far lower for
    more similar pairs. Pairs below the threshold are never linked.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-5,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "shingles need a word, and threshold and miss probability lie between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.band_rows = _max_band_size(threshold, miss_probability / 2)
        self.bands = NUM_HASHES // self.band_rows
        pruning_steps = range(
            _HASHES_PER_PRUNING_STEP, NUM_HASHES + 1, _HASHES_PER_PRUNING_STEP
        )
        self.least_matches = {
            n: _min_matches(n, threshold, miss_probability / 2 / len(pruning_steps))
            for n in pruning_steps
        }
        self._ratio = Fraction(threshold).limit_denominator(10_000).as_integer_ratio()

    def reaches(self, intersection_size, left_size, right_size):
        """Check whether the Jaccard similarity reaches the threshold. Accepts scalars, arrays or columns."""
        numerator, denominator = self._ratio
        return denominator * intersection_size >= numerator * (
            left_size + right_size - intersection_size
        )

    def survivors(
        self, signatures: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass every pruning step. Pruned pairs are not compared further."""
        remaining = np.arange(len(left_rows))
        matches = np.zeros(len(left_rows), int)
        for num_compared, min_matches in self.least_matches.items():
            if not len(remaining):
                break
            batch = signatures[
                :, num_compared - _HASHES_PER_PRUNING_STEP : num_compared
            ]
            matches += (
                batch[left_rows[remaining]] == batch[right_rows[remaining]]
            ).sum(axis=1)
            remaining = remaining[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return remaining

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's unhashed shingles as tuples of words. The text must contain at least one word."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(self.shingle_words)), strict=False)
        ) or {tuple(words)}

    def are_linked(self, left: bytes, right: bytes) -> bool:
        left_set = self.shingles(left)
        right_set = self.shingles(right)
        return self.reaches(len(left_set & right_set), len(left_set), len(right_set))

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as a sorted array of 64-bit hashes."""
        data, offsets = to_byte_buffer(texts)
        words = WordIndex(
            to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
        )
        word_hashes = words.hashes()
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.first.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(rolling_hashes(word_hashes[start:end], end - start))
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        return shingle_sets

    def sketch(self, texts: pa.Array) -> list:
        """Compute the size, digest and MinHash signature of each text's shingle set."""
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((NUM_HASHES, len(shingle_sets)), SIGNATURE_DTYPE)
        odd_multipliers = (
            mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for min_hashes, multiplier in zip(signatures, odd_multipliers, strict=True):
            min_hashes[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        digests = [blake2b(hashes, digest_size=16).digest() for hashes in shingle_sets]
        return [
            sizes,
            digests,
            to_binary_array(
                signatures.T.ravel(), np.arange(len(shingle_sets) + 1) * NUM_HASHES
            ),
        ]

    def parities(self, texts: pa.Array) -> list[list[bytes]]:
        """Compute each text's parity bitmap, where a bit is set if an odd number of shingles hash to it."""
        bit_indices = (
            (hashes % _PARITY_BITS).view(np.int64) for hashes in self.hashed_sets(texts)
        )
        return [
            [
                np.packbits(np.bincount(indices, minlength=_PARITY_BITS) & 1).tobytes()
                for indices in bit_indices
            ]
        ]


def intersection_upper_bound(
    left_parities: np.ndarray, right_parities: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return a guaranteed upper bound on the intersection size of two sets whose sizes sum to ``total_sizes``.

    Each differing parity bit implies at least one distinct shingle in the symmetric difference.
    """
    return (
        total_sizes
        - np.bitwise_count(left_parities ^ right_parities).sum(axis=-1, dtype=int)
    ) // 2


def to_parity_matrix(parities: pa.Array) -> np.ndarray:
    """Convert serialized parity bitmaps to a matrix with one row per bitmap."""
    return to_byte_buffer(parities)[0].view(np.uint64).reshape(-1, _PARITY_BITS // 64)


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert serialized signatures to a matrix with one row per signature."""
    return to_byte_buffer(signatures)[0].view(SIGNATURE_DTYPE).reshape(-1, NUM_HASHES)
