"""Pre-aggregated left joins of pins to geo or user records, used as input to the standard reports.

The join is many-to-many: a post with two pins and three geo records yields six pairs. To avoid this fan-out,
each side is first grouped by the requested columns and counted, and the counts are multiplied into the
``pairs`` column. Duplicate deliveries of a post therefore add no join cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import busy_posts
from corkboard.functions.ages import DEFAULT_AGE_GROUP, age_group
from corkboard.functions.times import utc_year
from corkboard.operators.joins import count_pairs, count_by_post

# Grouping by these pin columns leaves few rows per post, however often it was delivered. Other columns, such
# as the poster, can leave one row per record, so the join needs skew handling.
_LOW_CARDINALITY_COLUMNS = {"category", "is_image_or_video"}


def _pairs(pins: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    right_cols = [name for name in columns if name in right.columns]
    pin_cols = [name for name in columns if name not in right_cols]
    hot_keys = (
        None if _LOW_CARDINALITY_COLUMNS.issuperset(pin_cols) else busy_posts(pins)
    )
    return count_pairs(
        count_by_post(pins, *pin_cols), count_by_post(right, *right_cols), hot_keys
    )


def pin_geo_pairs(pins: DataFrame, geo: DataFrame, *columns: str) -> DataFrame:
    """Count pin-geo ``pairs`` by ``ind`` and ``columns`` (pin columns, ``country`` or ``post_year``).

    A pin with no matching geo record counts as one pair, with a null country and year.
    """
    locations = geo.select(
        "ind", "country", utc_year(F.col("timestamp")).alias("post_year")
    )
    return _pairs(pins, locations, columns)


def pin_user_pairs(pins: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Count pin-user ``pairs`` by ``ind`` and ``columns`` (pin columns, ``age_group`` or ``join_year``).

    A pin with no matching user counts as one pair, with age group ``50+`` and a null year.
    """
    user_attributes = users.select(
        "ind",
        age_group(F.col("age")).alias("age_group"),
        utc_year(F.col("date_joined")).alias("join_year"),
    )
    pairs = _pairs(pins, user_attributes, columns)
    return (
        pairs.fillna({"age_group": DEFAULT_AGE_GROUP})
        if "age_group" in columns
        else pairs
    )


def summed_over_posts(pairs: DataFrame) -> DataFrame:
    """Sum ``pairs`` across posts. No report needs ``ind``, and dropping it makes the result small enough to persist."""
    return pairs.groupBy(*pairs.drop("ind", "pairs").columns).agg(
        F.sum("pairs").alias("pairs")
    )
