"""Images that appear in multiple posts, and the repost graph of their posters.

Each image's posters are connected in a star rather than a clique, so the number of edges for a viral image
grows linearly with its number of posters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import filter_pins_with_poster, with_post_time
from corkboard.operators.graphs import page_rank, with_component
from corkboard.operators.joins import with_group_aggregates
from corkboard.sources.scratch import materialize


def _filter_pins_with_image(pins: DataFrame) -> DataFrame:
    return filter_pins_with_poster(pins).filter(F.col("image_src") != "")


def _get_image_uses(pins: DataFrame, geo: DataFrame) -> DataFrame:
    return with_post_time(
        _filter_pins_with_image(pins), geo, "image_src", "poster_name"
    )


def _earliest_image_use() -> Column:
    """Return an aggregate expression for the earliest use of an image. Null timestamps sort last."""
    return F.min(
        F.struct(
            F.col("posted_at").isNull().alias("undated"),
            "posted_at",
            "ind",
            "poster_name",
        )
    )


def reposted_images(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Return one row per image used in two or more posts, with its first poster and its post and poster counts."""
    image_stats = (
        _get_image_uses(pins, geo)
        .groupBy("image_src")
        .agg(
            F.count_distinct("ind").alias("posts"),
            F.count_distinct("poster_name").alias("posters"),
            _earliest_image_use().alias("first"),
            F.max("posted_at").alias("last_post_at"),
        )
    )
    return image_stats.filter(F.col("posts") > 1).select(
        "image_src",
        "posts",
        "posters",
        F.col("first.ind").alias("first_ind"),
        F.col("first.poster_name").alias("first_poster"),
        F.col("first.posted_at").alias("first_post_at"),
        "last_post_at",
    )


def build_repost_edges(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Return distinct edges from each reposter (``src``) to the image's first poster (``dst``), without self-loops."""
    image_uses = with_group_aggregates(
        materialize(_get_image_uses(pins, geo)),
        ["image_src"],
        _earliest_image_use()["poster_name"].alias("dst"),
        (F.min("ind") < F.max("ind")).alias("is_reposted"),
    )
    reposts = image_uses.filter(
        F.col("is_reposted") & (F.col("poster_name") != F.col("dst"))
    )
    return reposts.select(F.col("poster_name").alias("src"), "dst").distinct()


def poster_influence(
    pins: DataFrame, geo: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Return the number of ``reposters`` and the PageRank ``score`` of each poster in the repost graph."""
    return page_rank(build_repost_edges(pins, geo), damping).toDF(
        "poster_name", "reposters", "score"
    )


def find_repost_components(pins: DataFrame) -> DataFrame:
    """Group posters into connected components by shared images, labeling each with its minimum poster name."""
    image_posters = materialize(
        _filter_pins_with_image(pins)
        .select("image_src", F.col("poster_name").alias("src"))
        .distinct()
    )
    edges = with_group_aggregates(
        image_posters, ["image_src"], F.min("src").alias("dst")
    )
    posters = with_component(
        filter_pins_with_poster(pins).select("poster_name").distinct(),
        "poster_name",
        edges,
    )
    components = with_group_aggregates(
        posters,
        ["component"],
        F.min("poster_name").alias("group_name"),
        F.count("*").alias("group_size"),
    )
    return components.select("poster_name", "group_name", "group_size")
