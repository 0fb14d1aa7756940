"""Reduce cleaned records, which may be duplicated or conflicting, to one row per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.ages import age_group
from corkboard.functions.times import utc_year
from corkboard.operators.cleaning import PIN_COLUMNS
from corkboard.operators.joins import HotKeys
from corkboard.operators.ranking import max_row_per_key

# Deduplication order: keep each post's pin with the most followers, using the other columns as tie-breakers.
PIN_PREFERENCE = (
    "follower_count",
    *(name for name in PIN_COLUMNS if name not in ("ind", "follower_count")),
)

# Lower than the usual skew threshold, because each version of a post fans out to all its geo or user records.
VERSIONS_PER_TASK = 10_000


def identified(df: DataFrame) -> DataFrame:
    """Return the records with a non-null post ID."""
    return df.filter(F.col("ind").isNotNull())


def filter_pins_with_poster(pins: DataFrame) -> DataFrame:
    """Return the pins with a non-null post ID and poster name."""
    return identified(pins).filter(F.col("poster_name").isNotNull())


def filter_pins_with_category(pins: DataFrame) -> DataFrame:
    """Return the pins with a non-null post ID and category."""
    return identified(pins).filter(F.col("category").isNotNull())


def busy_posts(df: DataFrame) -> HotKeys:
    """Detect hot post IDs that have enough records to skew a join on ``ind``."""
    return HotKeys.of(df, ["ind"], VERSIONS_PER_TASK)


def coordinate_columns() -> tuple[Column, Column]:
    """Return the ``latitude`` and ``longitude`` expressions for cleaned geo records."""
    return F.get("coordinates", 0).alias("latitude"), F.get("coordinates", 1).alias(
        "longitude"
    )


def post_years(geo: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``ind`` and UTC ``post_year`` in the geo records."""
    return (
        identified(geo)
        .select("ind", utc_year(F.col("timestamp")).alias("post_year"))
        .distinct()
    )


def with_post_time(pins: DataFrame, geo: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``ind`` and ``columns`` from pins and left-join each post's earliest time as ``posted_at``."""
    post_times = geo.groupBy("ind").agg(F.min("timestamp").alias("posted_at"))
    return busy_posts(pins).join(
        pins.select("ind", *columns).distinct(), post_times, "left"
    )


def best_pins(pins: DataFrame) -> DataFrame:
    """Return the highest-ranked pin for each post according to ``PIN_PREFERENCE``."""
    return max_row_per_key(identified(pins), ["ind"], PIN_PREFERENCE)


def dedupe_pins(pins: DataFrame) -> DataFrame:
    """Deduplicate pins like ``best_pins``, adding total (``copies``) and distinct (``versions``) pin counts."""
    versions = identified(pins).groupBy(*PIN_COLUMNS).agg(F.count("*").alias("copies"))
    posts = versions.groupBy("ind").agg(
        F.max(F.struct(*PIN_PREFERENCE)).alias("best"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return posts.select("*", "best.*").select(*PIN_COLUMNS, "copies", "versions")


def build_wide_posts(pins: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Build a denormalized table joining each post's preferred pin to its latest geo and user records.

    All three inputs are aggregated by ``ind``, so the joins need no additional shuffle.
    """
    locations = identified(geo).select(
        "ind", "country", *coordinate_columns(), "timestamp"
    )
    latest_locations = max_row_per_key(
        locations, ["ind"], ["timestamp", "country", "latitude", "longitude"]
    )
    latest_users = max_row_per_key(
        identified(users), ["ind"], ["date_joined", "age", "user_name"]
    )
    joined = (
        best_pins(pins)
        .join(latest_locations, "ind", "left")
        .join(latest_users, "ind", "left")
    )
    return joined.select(
        "ind",
        "unique_id",
        "title",
        "poster_name",
        "follower_count",
        "category",
        "country",
        "latitude",
        "longitude",
        "timestamp",
        utc_year(F.col("timestamp")).alias("post_year"),
        "user_name",
        "age",
        age_group(F.col("age")).alias("age_group"),
        "date_joined",
    )
