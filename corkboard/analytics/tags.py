"""Tag frequency, co-occurrence and community detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import filter_pins_with_category, identified
from corkboard.functions.text import split_tags
from corkboard.operators.graphs import communities
from corkboard.operators.joins import HotKeys, with_group_aggregates
from corkboard.operators.ranking import argmax, top_n_per_key
from corkboard.sources.scratch import materialize, materialize_with_metrics

# Pair counting is split across multiple tasks for posts with more tags than this.
TAGS_PER_TASK = 256

_MASK_BITS = 62
_SKETCH_MERGE_TASKS = 256


def explode_tags(pins: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``tag``, with one row per distinct tag of each pin."""
    # With a plain explode, Spark adds an empty-array filter that evaluates the split a second time.
    tags = pins.select(
        *columns, F.explode_outer(split_tags(F.col("tag_list"))).alias("tag")
    )
    return tags.filter(F.col("tag").isNotNull())


def top_tags_by_category(pins: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` tags in each category, ranked by number of distinct posts."""
    post_tags = explode_tags(filter_pins_with_category(pins), "category", "ind")
    post_counts = post_tags.groupBy("category", "tag").agg(
        F.count_distinct("ind").alias("posts")
    )
    top_tags = top_n_per_key(post_counts, ["category"], [F.desc("posts"), "tag"], count)
    return top_tags.select("category", "position", "tag", "posts")


def frequent_tags(
    pins: DataFrame, share: float = 0.003, error: float = 0.001
) -> DataFrame:
    """Find every tag with at least ``share`` of all tag occurrences, using fixed-size sketches.

    ``uses`` is accurate to within ``error`` times the total, and no tag below ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    threshold = share - error / 2
    # With this many counters, the frequent-items sketch's error is below a quarter of ``error``.
    num_counters = math.ceil(4 * 3.5 / error)
    num_candidates = min(math.ceil(1 / (share - error)), num_counters)
    # Each task builds one sketch. Merge them in two stages so that no single task merges them all.
    sketches = (
        explode_tags(pins)
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {num_counters})").alias("sketch"),
            F.count("*").alias("uses"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    # Group by a constant, because Spark fails when combining zero sketches, as happens if the input has no tags.
    merged = sketches.groupBy(F.lit(True)).agg(
        top_k.alias("top"), F.sum("uses").alias("all_uses")
    )
    estimates = merged.select(F.inline("top").alias("tag", "uses"), "all_uses")
    return estimates.filter(F.col("uses") >= threshold * F.col("all_uses")).select(
        "tag", "uses"
    )


def tag_pairs(
    pins: DataFrame, min_posts: int = 3, tags_per_task: int = TAGS_PER_TASK
) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_posts`` posts, with their ``lift``.

    A post has the tags of all its pins, so its tag list is unbounded. Three optimizations limit the work
    without changing any count. Tags with fewer than ``min_posts`` posts are pruned. Up to ``min_posts - 1`` of
    the longest lists are excluded from the self-join, as they can't make a pair frequent on their own: each
    tag records its membership in them in a bitmask instead. Any other long list is salted across several tasks.
    """
    post_tags = materialize(explode_tags(identified(pins), "ind").distinct())
    list_sizes, metrics = materialize_with_metrics(
        post_tags.groupBy("ind").count(), posts=F.count("*")
    )
    long_lists = list_sizes.filter(F.col("count") > tags_per_task).orderBy(
        F.desc("count")
    )
    masked_ids = [row.ind for row in long_lists.take(min(min_posts - 1, _MASK_BITS))]

    bit = F.coalesce(
        *(F.when(F.col("ind") == ind, 1 << i) for i, ind in enumerate(masked_ids)),
        F.lit(0),
    )
    with_tag_stats = with_group_aggregates(
        post_tags, ["tag"], F.count("*").alias("posts"), F.sum(bit).alias("mask")
    )
    pruned = with_tag_stats.filter(
        (F.col("posts") >= min_posts) & ~F.col("ind").isin(masked_ids)
    )
    a, b = (
        pruned.select(
            "ind",
            *(F.col(name).alias(f"{name}_{side}") for name in ("tag", "posts", "mask")),
        )
        for side in "ab"
    )
    cooccurrences = (
        HotKeys.from_sizes(list_sizes, tags_per_task)
        .join(a, b)
        .filter(F.col("tag_a") < F.col("tag_b"))
    )
    masked_count = F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    pairs = cooccurrences.groupBy("tag_a", "tag_b", "posts_a", "posts_b").agg(
        (F.count("*") + F.max(masked_count)).alias("posts")
    )
    marginal_product = F.col("posts_a").cast("double") * F.col("posts_b")
    lift = (F.col("posts") * float(metrics["posts"]) / marginal_product).alias("lift")
    return pairs.filter(F.col("posts") >= min_posts).select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b", lift
    )


def detect_tag_communities(
    pins: DataFrame, min_posts: int = 3, min_lift: float = 2.0
) -> DataFrame:
    """Detect communities in the graph of tag pairs whose lift exceeds ``min_lift``.

    An edge's weight is the pair's post count in excess of that threshold, so ubiquitous tags don't merge
    communities; a higher ``min_lift`` gives finer communities. ``community`` is the community's most used tag
    and ``posts`` is the post count of the tag itself. A tag with no edges forms a singleton community.
    """
    pairs = materialize(tag_pairs(pins, min_posts).filter(F.col("lift") > min_lift))
    # Scale weights by 1000 and round up, because integer sums don't depend on row order.
    weight = F.ceil(1000 * F.col("posts") * (1 - min_lift / F.col("lift")))
    assignments = communities(
        pairs.select("tag_a", "tag_b", weight).toDF("src", "dst", "weight")
    ).toDF("tag", "group")
    tag_counts = (
        explode_tags(identified(pins), "ind")
        .groupBy("tag")
        .agg(F.count_distinct("ind").alias("posts"))
    )
    labeled = with_group_aggregates(
        materialize(
            tag_counts.join(assignments, "tag", "left").withColumn(
                "group", F.coalesce("group", "tag")
            )
        ),
        ["group"],
        argmax("tag", "posts").alias("community"),
        F.count("*").alias("community_size"),
    )
    return labeled.select("tag", "community", "community_size", "posts")
