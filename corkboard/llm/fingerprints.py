"""Homomorphic fingerprints of a text's paragraphs, based on the lattice hash of Bellare and Micciancio (1997).

Each paragraph (non-empty line) is hashed to a vector of ``LANES`` integers, and a text's fingerprint is the sum
of these vectors modulo 2**32. Fingerprints are therefore independent of paragraph order, and can be updated
incrementally by adding and subtracting only the paragraphs that changed.
They protect against accidental collisions, not adversarial ones.

All functions use native column expressions that run in the JVM and support both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.columns import sanitize_text

LANES = 64
_LANE_BITS = 32

# Bit width of the odd integer that a paragraph adds to each lane. At this width sums rarely overflow, so the
# angle between two fingerprints still reflects how many paragraphs they share.
_TERM_BITS = 16


def _wrap_to_lane(total: Column) -> Column:
    """Wrap a 64-bit sum to a signed integer of ``_LANE_BITS`` bits."""
    return F.shiftright(F.shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast(
        "int"
    )


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as an array of ``LANES`` integers. Null or empty text gives all zeros."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_vector(sums: Column, digest: Column) -> Column:
        def hash_lane(lane: Column) -> Column:
            return F.shiftright(F.xxhash64(lane, digest), 64 - _TERM_BITS).bitwiseOR(1)

        return F.transform(sums, lambda total, lane: total + hash_lane(lane))

    zeros = F.array_repeat(F.lit(0).cast("bigint"), LANES)
    return F.aggregate(
        digests, zeros, add_vector, lambda sums: F.transform(sums, _wrap_to_lane)
    )


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, giving the fingerprint of their combined paragraphs."""
    return F.zip_with(left, right, lambda x, y: _wrap_to_lane(x.cast("bigint") + y))


def subtract(left: Column, right: Column) -> Column:
    """Subtract two fingerprints, removing the paragraphs of ``right`` from ``left``."""
    return F.zip_with(left, right, lambda x, y: _wrap_to_lane(x.cast("bigint") - y))


def update_fingerprint(
    old_fingerprint: Column, deleted_text: Column, inserted_text: Column
) -> Column:
    """Update a fingerprint incrementally, given the full text of the deleted and inserted paragraphs."""
    return add(
        subtract(old_fingerprint, fingerprint(deleted_text)), fingerprint(inserted_text)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints share (Dice coefficient), from 0 to 1.

    Returns exactly 1 for equal fingerprints and 0 if only one comes from an empty text. The error is about 1/8
    for unrelated texts and decreases as the overlap grows.
    """

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    dice = F.try_divide(2 * dot(left, right), dot(left, left) + dot(right, right))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(dice, F.lit(0.0)), F.lit(1.0))
    )


def fingerprint_to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    digits_per_lane = _LANE_BITS // 4
    return F.lower(
        F.array_join(
            F.transform(
                lanes, lambda lane: F.right(F.hex(lane + 2**40), F.lit(digits_per_lane))
            ),
            "",
        )
    )


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text. No rows are added or dropped."""
    return documents.withColumn("fingerprint", fingerprint(sanitize_text()))


def aggregate_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``fingerprint`` per group, such as a source or a snapshot. Null keys form their own group.

    The result doesn't depend on how paragraphs are distributed across documents. Partial aggregation runs within
    each task, so groups can be any size.
    """
    lane_sums = [
        F.sum(F.col("fingerprint")[lane].cast("decimal(28)")) % 2**_LANE_BITS
        for lane in range(LANES)
    ]
    total = F.transform(F.array(*lane_sums).cast("array<bigint>"), _wrap_to_lane)
    return df.groupBy(*keys).agg(total.alias("fingerprint"))
