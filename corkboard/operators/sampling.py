"""Deterministic sampling of posts. Sampling is hash-based, so a retried task selects the same rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.ranking import with_running_total
from corkboard.records import PIN, RecordKind

# Sampling seed used by the producers.
SEED = 100


def sample_posts(df: DataFrame, one_in: int, seed: int = SEED) -> DataFrame:
    """Sample the records of about one post in ``one_in``. The same seed selects the same posts in every table."""
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), "ind"), one_in) == 0
    return df.filter(F.col("ind").isNotNull() & is_sampled)


def sample_posts_with_replacement(
    sources: Mapping[RecordKind, DataFrame], draws: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample posts with replacement, returning ``draw_no``, ``ind`` and one struct per source row.

    Sampling is uniform over the ids in the pin source, even if they have gaps: each id gets a contiguous
    index and each draw selects an index. ``draws`` defaults to the number of pins. Each struct is named
    after its record kind and is null if the post is missing from that source.
    """
    ids_df = sources[PIN].select(F.col(PIN.id_field).alias("ind"))
    population_size = ids_df.count()
    draws = population_size if draws is None else draws
    if draws and not population_size:
        raise ValueError("there are no pins to draw from")

    # Hash the ids into about sqrt(n) buckets so that each window partition sorts only about sqrt(n) rows.
    bucket = F.pmod(F.xxhash64("ind"), math.isqrt(population_size) + 1)
    indexed_df = with_running_total(ids_df, [], bucket, ["ind"], F.lit(1))
    draws_df = ids_df.sparkSession.range(1, draws + 1).select(
        F.col("id").alias("draw_no"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), max(population_size, 1)).alias(
            "weight_before"
        ),
    )
    sampled_df = draws_df.join(indexed_df, "weight_before")
    for kind, source_df in sources.items():
        struct_df = source_df.select(
            F.col(kind.id_field).alias("ind"), F.struct("*").alias(kind.name)
        )
        sampled_df = sampled_df.join(struct_df, "ind", "left")
    return sampled_df.select("draw_no", "ind", *(kind.name for kind in sources))


def get_sampled_rows(sampled_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Extract the source rows of one kind from ``sample_posts_with_replacement`` output, once per draw."""
    return sampled_df.filter(F.col(kind.name).isNotNull()).select(f"{kind.name}.*")
