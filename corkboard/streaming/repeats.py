"""Deduplication for skewed streams, where one record may account for a large share of the traffic.

A streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so all duplicates would go to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salt buckets per key. The state layout depends on it: don't change it for an existing checkpoint.
SALT_BUCKETS = 256


def deduplicate_salted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep between one and ``SALT_BUCKETS`` rows per key, salting by ``sequence_number`` and ``arrival``."""
    salted_df = df.withColumn(
        "_part", F.pmod(F.xxhash64("sequence_number", "arrival"), SALT_BUCKETS)
    )
    return salted_df.dropDuplicates([*keys, "_part"]).drop("_part")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Including a watermarked window in ``keys`` lets Spark evict old state."""
    return deduplicate_salted(df, keys).dropDuplicates(list(keys))


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp that ``is_first_seen`` requires. It stays the same when a batch is retried."""
    return df.withColumn("_batch", F.current_timestamp())


def is_first_seen() -> Column:
    """Return an aggregate expression that is true if the group first appeared in the current batch."""
    return F.min("_batch") == F.max("_batch")
