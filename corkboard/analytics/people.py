"""Entity resolution for user records, tolerating corrupted names and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import busy_posts, identified
from corkboard.functions.text import ERROR_MARKER, fingerprint
from corkboard.functions.times import parse_iso_time
from corkboard.operators.graphs import with_component
from corkboard.operators.joins import union_all, with_group_aggregates, detect_hot_keys
from corkboard.sources.scratch import materialize, stored_result


def _normalize_name(col_name: str) -> Column:
    """Trim and lowercase a name column, replacing blanks and error markers with null."""
    return F.when(
        F.col(col_name) != ERROR_MARKER, F.nullif(F.lower(F.trim(col_name)), F.lit(""))
    )


def _build_match_keys(users: DataFrame, pins: DataFrame) -> DataFrame:
    """Hash every two non-null attributes of each user-pin pair into a match key (``clue``) for the post."""
    accounts = (
        identified(pins)
        .select("ind", _normalize_name("poster_name").alias("account"))
        .dropna()
        .distinct()
    )
    hot_keys = busy_posts(users)
    attribute_dfs = (
        users.select("ind", attr).dropna().distinct() for attr in ("name", "joined")
    )
    with_accounts = [hot_keys.join(df, accounts) for df in attribute_dfs]
    return union_all(
        df.select("ind", fingerprint(*df.drop("ind").columns).alias("clue"))
        for df in (users.dropna(), *with_accounts)
    )


@stored_result
def resolve_people(raw_users: DataFrame, pins: DataFrame) -> DataFrame:
    """Map each post with a user record to a ``person_id``, with that person's post count and most common sign-up time.

    A user record joined to a pin of the same post has three attributes: full name, sign-up time and account. Posts
    that match on two non-null attributes belong to the same person, and matches are transitive. ``person_id`` is
    the person's smallest post ID. Posts that share a match key are linked to one representative, not pairwise.
    """
    first_name = _normalize_name("first_name")
    last_name = _normalize_name("last_name")
    full_name = F.when(
        first_name.isNotNull() & last_name.isNotNull(), F.array(first_name, last_name)
    )
    signup_micros = F.unix_micros(parse_iso_time(F.col("date_joined")))
    users = materialize(
        identified(raw_users)
        .select("ind", full_name.alias("name"), signup_micros.alias("joined"))
        .distinct()
    )

    edges = with_group_aggregates(
        materialize(_build_match_keys(users, pins)), ["clue"], F.min("ind").alias("dst")
    )
    posts = with_component(
        users.select("ind").distinct(), "ind", edges.withColumnRenamed("ind", "src")
    )
    signup_counts = (
        users.select("ind", "joined")
        .dropna()
        .distinct()
        .join(posts, "ind")
        .groupBy("component", "joined")
        .count()
    )
    signup_modes = signup_counts.groupBy("component").agg(
        F.min_by("joined", F.struct(-F.col("count"), "joined")).alias("joined")
    )
    component_sizes = posts.groupBy("component").agg(
        F.min("ind").alias("person_id"), F.count("*").alias("count")
    )
    people, hot_keys = detect_hot_keys(
        component_sizes.join(signup_modes, "component", "left"), ["component"]
    )
    return hot_keys.join(posts, people).select(
        "ind",
        "person_id",
        F.col("count").alias("person_posts"),
        F.timestamp_micros("joined").alias("date_joined"),
    )
