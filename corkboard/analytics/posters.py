"""Poster analytics: profiles, sessions, follower history and sign-up cohorts.

Pins can be heavily skewed towards one poster, so nothing here sorts or joins records by poster alone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.analytics.posts import (
    filter_pins_with_poster,
    busy_posts,
    post_years,
    with_post_time,
)
from corkboard.analytics.reports import JOIN_YEARS
from corkboard.functions.times import YearRange, in_year_range, utc_year
from corkboard.operators.decoding import decode_stream
from corkboard.operators.ranking import argmax
from corkboard.operators.sequences import (
    compute_range_boundaries,
    sessionize,
    compute_value_runs,
)
from corkboard.records import PIN
from corkboard.session import shuffle_partitions

SESSION_GAP = timedelta(minutes=30)

# Limits the size of the quantile sketch used to compute bucket boundaries.
_MAX_TIME_BUCKETS = 4096


def top_poster_by_country(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Return each country's poster with the highest recorded follower count, ranking countries by that count."""
    top_poster_aggs = [
        argmax("poster_name", "follower_count").alias("poster_name"),
        F.max("follower_count").alias("follower_count"),
    ]
    top_per_post = (
        filter_pins_with_poster(pins)
        .filter(F.col("follower_count").isNotNull())
        .groupBy("ind")
        .agg(*top_poster_aggs)
    )
    with_country = top_per_post.join(
        geo.filter(F.col("country").isNotNull()).select("ind", "country").distinct(),
        "ind",
    )
    # The unpartitioned window is safe because its input has only one row per country.
    country_rank = F.rank().over(Window.orderBy(F.desc("follower_count")))
    return (
        with_country.groupBy("country")
        .agg(*top_poster_aggs)
        .withColumn("country_rank", country_rank)
    )


def poster_profiles(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Return each poster's post count, maximum follower count, top category, country count and active period."""
    pins = filter_pins_with_poster(pins)
    post_stats = pins.groupBy("poster_name").agg(
        F.count_distinct("ind").alias("posts"),
        F.max("follower_count").alias("max_followers"),
    )
    category_counts = pins.groupBy("poster_name", "category").agg(
        F.count_distinct("ind").alias("posts")
    )
    top_categories = category_counts.groupBy("poster_name").agg(
        argmax("category", "posts").alias("main_category")
    )

    locations = geo.groupBy("ind", "country").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    poster_locations = busy_posts(pins).join(
        pins.select("ind", "poster_name").distinct(), locations, "left"
    )
    geo_stats = poster_locations.groupBy("poster_name").agg(
        F.count_distinct("country").alias("countries"),
        F.min("first").alias("first_post_at"),
        F.max("last").alias("last_post_at"),
    )
    return post_stats.join(top_categories, "poster_name").join(geo_stats, "poster_name")


def poster_sessions(
    pins: DataFrame, geo: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each poster's posts, starting a new session after more than ``gap`` of inactivity."""
    posts = with_post_time(filter_pins_with_poster(pins), geo, "poster_name").filter(
        F.col("posted_at").isNotNull()
    )
    return sessionize(posts, "poster_name", "posted_at", gap).withColumnRenamed(
        "events", "posts"
    )


def follower_history(records: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Build an SCD Type 2 history of each poster's follower count from archived stream records.

    The archive is split into ``num_buckets`` equal-sized sequence ranges, by default four per shuffle partition.
    """
    num_buckets = num_buckets or min(
        4 * shuffle_partitions(records.sparkSession), _MAX_TIME_BUCKETS
    )
    boundaries = compute_range_boundaries(
        records, F.col("sequence_number"), num_buckets
    )
    pins = decode_stream(records, PIN, keep=["sequence_number", "arrived_at"])
    valid_pins = pins.dropna(subset=["poster_name", "follower_count"])
    runs = compute_value_runs(
        valid_pins,
        "poster_name",
        "sequence_number",
        "follower_count",
        "arrived_at",
        boundaries,
    )
    return runs.withColumnsRenamed(
        {
            "run": "version",
            "opened": "valid_from",
            "closed": "valid_to",
            "length": "records",
        }
    )


def cohort_activity(
    geo: DataFrame, users: DataFrame, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Compute the share of each sign-up cohort that posts in its sign-up year and in each later year.

    People are keyed by name and sign-up time, since names are not unique.
    """
    person_keys = ["user_name", "date_joined"]
    named_users = users.filter(F.col("user_name").isNotNull()).withColumn(
        "join_year", utc_year(F.col("date_joined"))
    )
    cohort_users = named_users.filter(in_year_range("join_year", years))
    cohort_sizes = cohort_users.groupBy("join_year").agg(
        F.count_distinct(*person_keys).alias("cohort_people")
    )
    active_counts = (
        busy_posts(users)
        .join(
            cohort_users.select("ind", "join_year", *person_keys).distinct(),
            post_years(geo),
        )
        .withColumn("years_after", F.col("post_year") - F.col("join_year"))
        .filter(F.col("years_after") >= 0)
        .groupBy("join_year", "years_after")
        .agg(F.count_distinct(*person_keys).alias("active_people"))
    )
    active_share = (F.col("active_people") / F.col("cohort_people")).alias(
        "active_share"
    )
    return active_counts.join(cohort_sizes, "join_year").select(
        "join_year", "years_after", "cohort_people", "active_people", active_share
    )
