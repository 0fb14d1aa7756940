"""Recommend tags to each poster based on tag popularity within their communities of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import filter_pins_with_poster
from corkboard.analytics.tags import detect_tag_communities, explode_tags
from corkboard.operators.joins import HotKeys
from corkboard.operators.ranking import top_n_per_key, with_running_total
from corkboard.sources.scratch import materialize

# Sentinel key for the ranking of all tags (never a community name), and its weight relative to a community's.
_OVERALL_RANKING = ""
_OVERALL_WEIGHT = 0.01

_TIE_BUCKETS = 64
_RANKS_PER_TASK = 10_000


def _rank_tags(tag_usage: DataFrame, communities: DataFrame) -> DataFrame:
    """Rank tags by poster count, overall and per community. ``chart`` is the ranking, ``place`` the 0-based rank."""
    popularity = tag_usage.groupBy("tag").agg(F.count("*").alias("posters"))
    ranking_key = F.explode(
        F.array_compact(F.array("community", F.lit(_OVERALL_RANKING)))
    ).alias("chart")
    entries = materialize(
        popularity.join(communities, "tag", "left").select(
            "tag", "posters", ranking_key
        )
    )
    sort_bucket = F.struct(-F.col("posters"), F.pmod(F.xxhash64("tag"), _TIE_BUCKETS))
    ranked = with_running_total(entries, ["chart"], sort_bucket, ["tag"], F.lit(1))
    return ranked.select("chart", F.col("weight_before").alias("place"), "tag")


def _candidate_ranks(interests: DataFrame, top_n: int) -> DataFrame:
    """Generate the first ``used + top_n`` ranks per poster and ranking, enough to cover the top unused tags."""
    last_rank = F.col("used") + top_n - 1
    blocks = interests.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_rank, F.lit(_RANKS_PER_TASK)))
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_TASK - 1, last_rank)
    )
    repartitioned = blocks.repartition("poster_name", "start")
    return repartitioned.select(
        "poster_name", "chart", "interest", F.explode(ranks).alias("place")
    )


def recommend_tags(pins: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` best unused tags for each poster who has tags, with a 1-based ``position``.

    A tag's score is the poster's usage of its community divided by the tag's rank in that community. The
    overall ranking serves as a fallback. Scores decrease with rank, so the top of each ranking is guaranteed
    to hold the best unused tags, which avoids cross joining posters with all tags or with each other.
    """
    pins = filter_pins_with_poster(pins)
    tag_usage = explode_tags(pins, "poster_name", "ind").groupBy("poster_name", "tag")
    tag_usage = materialize(tag_usage.agg(F.count_distinct("ind").alias("posts")))
    rankings = materialize(
        _rank_tags(
            tag_usage, detect_tag_communities(pins).filter(F.col("community_size") > 1)
        )
    )

    weight = F.when(F.col("chart") == _OVERALL_RANKING, _OVERALL_WEIGHT).otherwise(1.0)
    interests = (
        HotKeys.of(tag_usage, ["tag"])
        .join(tag_usage, rankings)
        .groupBy("poster_name", "chart")
        .agg((F.sum("posts") * weight).alias("interest"), F.count("*").alias("used"))
    )
    ranks = materialize(_candidate_ranks(interests, top_n))
    candidates = HotKeys.of(ranks, ["chart", "place"]).join(ranks, rankings)
    scores = candidates.groupBy("poster_name", "tag").agg(
        F.max(F.col("interest") / (F.col("place") + 1)).alias("score")
    )
    unused_tags = scores.join(tag_usage, ["poster_name", "tag"], "left_anti")
    return top_n_per_key(
        unused_tags, ["poster_name"], [F.desc("score"), "tag"], top_n
    ).select("poster_name", "position", "tag")
