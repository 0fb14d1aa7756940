"""Incremental updates to the category-by-country report, avoiding a full recomputation.

The inputs are ledgers: narrow tables of category and country counts per post. The daily refresh and the
live report each maintain one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics.posts import identified
from corkboard.operators.joins import count_by_post, union_all
from corkboard.sources.tables import CompactingTable

LEDGER_SCHEMA = "ind bigint, is_pin boolean, value string, period int, copies bigint"

_LEDGER_SHARDS = 4096


def _shard_column() -> Column:
    return F.pmod(F.hash("ind"), F.lit(_LEDGER_SHARDS)).alias("shard")


class Ledger(CompactingTable):
    """Persisted counts for all posts, sorted by a hash of the post id to enable data skipping."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self._summed)

    @staticmethod
    def _summed(entries: DataFrame) -> DataFrame:
        grouped = identified(entries).groupBy(_shard_column(), "ind", "is_pin", "value")
        return grouped.agg(F.sum("copies").alias("copies")).sortWithinPartitions(
            "shard", "ind"
        )

    def entries_beside(self, new_entries: DataFrame) -> DataFrame:
        """Read the stored entries of every shard that contains a post in ``new_entries``."""
        shards = [
            shard
            for (shard,) in new_entries.select(_shard_column()).distinct().collect()
        ]
        shard_filter = (
            f"shard IN ({', '.join(map(str, shards))})" if shards else "false"
        )
        return (
            self.read(f"{LEDGER_SCHEMA}, shard int").filter(shard_filter).drop("shard")
        )


def build_ledger_entries(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Aggregate cleaned records into ledger entries. Each needs a ``period`` that increases with delivery time."""

    def to_entries(df: DataFrame, value_col: str) -> DataFrame:
        return df.select(
            "ind",
            F.lit(value_col == "category").alias("is_pin"),
            F.col(value_col).alias("value"),
            "period",
        )

    return count_by_post(
        union_all([to_entries(pins, "category"), to_entries(geo, "country")]),
        "is_pin",
        "value",
        "period",
    )


def compute_count_deltas(
    existing_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Return the ``change`` in count per country and category for each ``period`` in ``new_entries``.

    Every pin is first counted under the null country. A pin-geo pair counts from the later of its two periods,
    and a post's first geo record adds a negative entry that retracts its pins from the null country.
    ``existing_entries`` are only used for posts that have new entries.
    """
    history = existing_entries.join(
        new_entries.select("ind").distinct(), "ind", "left_semi"
    )
    prior_counts = history.groupBy("ind", "is_pin", "value").agg(
        F.sum("copies").alias("copies")
    )
    entries = identified(union_all([new_entries, prior_counts]))

    pins = entries.filter("is_pin").select(
        "ind", F.col("value").alias("category"), "period", "copies"
    )
    geo = entries.filter(~F.col("is_pin")).select("ind", "value", "period", "copies")
    retractions = geo.groupBy("ind").agg(
        F.min(F.struct("period"))["period"].alias("period"), F.lit(-1).alias("copies")
    )
    country_entries = union_all([geo, retractions]).toDF(
        "ind", "country", "since", "partners"
    )

    # Prior counts have a null period, so a pair has a period only if at least one side is new.
    pair_deltas = pins.join(country_entries, "ind").select(
        F.greatest("period", "since").alias("period"),
        "country",
        "category",
        (F.col("copies") * F.col("partners")).alias("change"),
    )
    new_pin_deltas = new_entries.filter("is_pin").select(
        "period", F.col("value").alias("category"), F.col("copies").alias("change")
    )
    deltas = union_all(
        [pair_deltas.filter(F.col("period").isNotNull()), new_pin_deltas]
    )
    return deltas.groupBy("period", "country", "category").agg(
        F.sum("change").alias("change")
    )
