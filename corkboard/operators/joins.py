"""Joins for duplicate and heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.session import shuffle_partitions
from corkboard.sources.scratch import materialize, materialize_with_metrics

# A key with more rows than this is hot, and is salted into buckets of about this size.
ROWS_PER_TASK = 50_000

# These cap the broadcast list of hot keys and the replication of their right-side rows. Keys that don't fit
# in the list are joined without salting; each of them has less than 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_PARTS = 4096

_SAMPLED_ROWS_PER_PART = 100
_LEAST_ROWS_PER_TASK = 256

# Size of the broadcast key bitmap in 64-bit words. It stays selective up to tens of millions of keys.
_FILTER_WORDS = 2**21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_sample_fraction(rows_per_task: int) -> float:
    """Return a sampling fraction large enough to detect keys with more than ``rows_per_task`` rows."""
    return min(1.0, _SAMPLED_ROWS_PER_PART / rows_per_task)


@dataclass(frozen=True)
class HotKeys:
    """Values of the join key ``on`` that have too many rows for one task, and a salted join that spreads them.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, and it
    measures input bytes rather than output rows. This class covers the other cases, such as a join with
    per-key aggregates. ``parts`` lists each hot key with its number of salt buckets (``_parts``), or is None if
    no key is hot. It only affects partitioning, not results, so estimates are sufficient. Where keys may become
    hot later, as in a stream, ``least_parts`` sets a minimum number of salt buckets for every key.
    """

    on: list[str]
    parts: DataFrame | None = None
    least_parts: int = 1

    @classmethod
    def from_sizes(
        cls, counts_df: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> HotKeys:
        """Select the hot keys from a DataFrame of key columns and a ``count``."""
        on = counts_df.drop("count").columns
        num_salts = F.least(
            F.ceil(F.col("count") / rows_per_task), F.lit(MAX_PARTS)
        ).alias("_parts")
        hot_df = (
            counts_df.filter(F.col("count") > rows_per_task)
            .orderBy(F.desc("count"), *on)
            .limit(MAX_HOT_KEYS)
        )
        # Materialize so that both sides of a join see the same list even if a task is retried.
        return cls(
            on, None if hot_df.isEmpty() else materialize(hot_df.select(*on, num_salts))
        )

    @classmethod
    def of(
        cls, rows: DataFrame, on: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ) -> HotKeys:
        """Detect the hot keys of ``rows`` by sampling the key columns."""
        fraction = skew_sample_fraction(rows_per_task)
        sample_df = rows.select(*on).sample(fraction, seed=0)
        return cls.from_sizes(
            sample_df.groupBy(*on).agg((F.count("*") / fraction).alias("count")),
            rows_per_task,
        )

    def join(
        self, rows: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join that salts hot keys in ``rows`` and replicates only their ``right_df`` rows."""
        if self.parts is None:
            return rows.join(right_df, self.on, how)
        return (
            self.deal(rows)
            .join(self.copy(right_df), [*self.on, "_part"], how)
            .drop("_part")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the salt column ``_part``. It is derived from a hash of the row, so aggregate identical rows first.

        Null keys never match, so their rows can take any salt value.
        """
        row_hash = F.xxhash64(*rows.columns)
        has_null_key = reduce(or_, map(F.isnull, self.on))
        salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, "_parts"))
        return self._with_parts(rows).select(*rows.columns, salt.alias("_part"))

    def copy(self, right_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``_part``) of its key."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
        return self._with_parts(right_df).select(*right_df.columns, all_salts)

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        min_salts = F.lit(self.least_parts).cast("bigint")
        if self.parts is None:
            return rows.withColumn("_parts", min_salts)
        joined_df = rows.join(F.broadcast(self.parts), self.on, "left")
        return joined_df.withColumn("_parts", F.greatest("_parts", min_salts))


def detect_hot_keys(
    totals_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotKeys]:
    """Materialize per-key aggregates that include a row ``count``, and return them with their hot keys.

    The counts are exact, so here a key is hot as soon as it exceeds one task's share of all rows.
    """
    materialized_df, metrics = materialize_with_metrics(
        totals_df, largest=F.max("count"), all=F.sum("count")
    )
    avg_partition_rows = (metrics["all"] or 0) // shuffle_partitions(
        totals_df.sparkSession
    )
    rows_per_task = min(max(avg_partition_rows, _LEAST_ROWS_PER_TASK), ROWS_PER_TASK)
    if (metrics["largest"] or 0) <= rows_per_task:
        return materialized_df, HotKeys(list(keys))
    return materialized_df, HotKeys.from_sizes(
        materialized_df.select(*keys, "count"), rows_per_task
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    ``rows`` is read three times, so pass a materialized DataFrame. Keys must not be null.
    """
    return HotKeys.of(rows, keys).join(rows, rows.groupBy(*keys).agg(*agg_exprs))


def split_by_key(
    rows: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys_df`` and the rest, without shuffling ``rows``.

    This uses a bitmap of key hashes (a single-hash Bloom filter), so the first result has some false positives
    and still needs an exact join. It avoids shuffling wide rows for a join that matches few of them. Null is
    treated as a regular key.
    """
    key_hash = F.xxhash64(F.col(key).cast(keys_df.schema[key].dataType))
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    prefix = f"_{uuid4().hex}"
    bitmap_df = keys_df.groupBy(word_idx.alias(f"{prefix}_word")).agg(
        F.bit_or(bit_mask).alias(f"{prefix}_bits")
    )
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_idx == F.col(f"{prefix}_word"), "left"
    )
    may_match = F.coalesce(f"{prefix}_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop(*bitmap_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bitmap_df.columns)


def count_by_post(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Count records per post and value of ``columns``, returning the count as ``copies``."""
    return records.groupBy("ind", *columns).agg(F.count("*").alias("copies"))


def count_pairs(
    pins: DataFrame, right_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join two pre-aggregated counts by post. ``pairs`` is the row count that joining the records would give.

    A post delivered a million times on each side produces one row here instead of a trillion.
    A pin with no match or no id counts once, with null right-side columns.
    """
    # Salt the pins even without hot keys; otherwise all rows with a null id would go to the same task.
    hot_keys = hot_keys or HotKeys(["ind"])
    replicated_df = hot_keys.copy(right_df.withColumnRenamed("copies", "partners"))
    joined_df = hot_keys.deal(pins).join(replicated_df, ["ind", "_part"], "left")
    pair_count = F.col("copies") * F.coalesce("partners", F.lit(1))
    return joined_df.withColumn("pairs", pair_count).drop("copies", "partners", "_part")
