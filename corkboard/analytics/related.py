"""Top-k similar posts by Jaccard similarity of their tags, for "more like this" recommendations.

Posts with identical tags are deduplicated into one ``set``, identified by their minimum id. Sets are compared on
each tag they share, and each comparison emits only a set's top matches. A pair of sets may be emitted several
times with partial overlap counts; any pair that affects the result is also emitted with its full count.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.analytics.posts import identified
from corkboard.analytics.tags import explode_tags
from corkboard.operators.joins import HotKeys, union_all, with_group_aggregates
from corkboard.operators.overlaps import (
    PAIR_SCHEMA,
    top_matches_by_counting,
    top_matches_by_subsets,
)
from corkboard.operators.ranking import top_n_per_key
from corkboard.session import shuffle_partitions
from corkboard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

# These control how a pair is compared, never whether it is: the maximum set size for subset matching, the
# maximum number of tags stored inline in a row, and the approximate number of sets per side in one comparison.
_SHORT_SET = 8
_CARRIED_TAGS = 256
_SETS_PER_BLOCK = 65_536

# Target number of (post, tag) rows per task in the large shuffles, so that each task's sort fits in memory.
_USES_PER_TASK = 250_000

_PAIR = ["set", "size", "related_set", "related_size"]

# Grouping key for sets that share a tag and fall in the same size band.
_GROUP = ["tag", "band"]


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (
        F.col("size") + F.col("related_size") - intersection_size
    )


def _add_related_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *(name if name in _GROUP else f"related_{name}" for name in rows.columns)
    )


def _can_exceed_threshold(max_overlap: Column, min_size: Column) -> Column:
    """Return whether a candidate within these bounds could exceed a set's similarity threshold ``to_beat``."""
    return max_overlap / (
        F.col("size") + F.greatest(min_size, max_overlap) - max_overlap
    ) > F.col("to_beat")


def _best(candidate_pairs: DataFrame, count: int, num_partitions: int) -> DataFrame:
    """Return each set's top ``count`` matches, with the similarity threshold ``to_beat`` for entering that list."""
    pairs = (
        candidate_pairs.repartition(num_partitions, "set")
        .groupBy(*_PAIR)
        .agg(F.max("shared_tags").alias("shared_tags"))
    )
    scored = pairs.withColumn("similarity", _jaccard(F.col("shared_tags")))
    top_matches = top_n_per_key(
        scored, ["set"], [F.desc("similarity"), "related_set"], count
    )
    kth_similarity = F.when(F.col("position") == count, F.col("similarity")).otherwise(
        0.0
    )
    return materialize(
        top_matches.withColumn(
            "to_beat", F.max(kth_similarity).over(Window.partitionBy("set"))
        )
    )


def _build_tag_suffixes(sets: DataFrame) -> DataFrame:
    """Explode sets by ``tag``, with the length (``left``) of the suffix starting there and, if short, its tags (``tail``)."""
    exploded = sets.select("*", F.posexplode("tags").alias("place", "tag"))
    suffix_length = F.size("tags") - F.col("place")
    suffix = F.when(
        suffix_length <= _CARRIED_TAGS,
        F.slice("tags", F.col("place") + 1, suffix_length),
    )
    return exploded.withColumns({"left": suffix_length, "tail": suffix}).drop(
        "tags", "place"
    )


def _compare_suffixes(
    queries: DataFrame,
    candidates: DataFrame,
    group_filter: Column,
    compare: Callable[[pa.Table], pa.Table],
    num_partitions: int,
) -> DataFrame:
    """Apply ``compare`` to the suffixes in ``queries`` and the groups of ``candidates`` that pass ``group_filter``.

    ``group_filter`` can reference a group's minimum ``related_size`` and maximum ``related_left``. Large groups are
    split into blocks and skewed queries are salted; every salt bucket is compared with every block.
    """
    candidates = candidates.withColumn(
        "band", F.ceil(F.log2(F.ceil(F.col("size") / _SHORT_SET)))
    )
    bounds = [F.min("size").alias("related_size"), F.max("left").alias("related_left")]
    groups = materialize(
        candidates.groupBy(*_GROUP).agg(
            F.ceil(F.count("*") / _SETS_PER_BLOCK).alias("blocks"), *bounds
        )
    )
    probes = HotKeys.of(queries, ["tag"]).join(queries, groups).filter(group_filter)
    probe_counts = materialize(probes.groupBy(*_GROUP, "blocks").count())
    probed_candidates = HotKeys.of(candidates, _GROUP).join(
        candidates, probe_counts.drop("count")
    )

    hot_keys = HotKeys.from_sizes(probe_counts.drop("blocks"), _SETS_PER_BLOCK)
    columns = [*_GROUP, "set", "size", "tail"]
    partition_keys = [*_GROUP, "block", "_part"]
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    hash_block = F.pmod(F.xxhash64("set"), "blocks").alias("block")
    sides = [
        hot_keys.deal(probes.select(*columns, "to_beat", all_blocks)),
        hot_keys.copy(probed_candidates.select(*columns, hash_block)),
    ]
    return (
        union_all(sides)
        .repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(compare, PAIR_SCHEMA)
    )


def _with_shared_tag_count(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each pair's shared tags. The longer list is joined last, so it isn't shuffled once per pair."""
    set_id = F.col("set")
    related_id = F.col("related_set")
    is_shorter = F.col("size") < F.col("related_size")
    ids = {
        "shorter": F.when(is_shorter, set_id).otherwise(related_id),
        "longer": F.when(is_shorter, related_id).otherwise(set_id),
    }
    joined = pairs = materialize(pairs.select(*_PAIR).distinct().withColumns(ids))
    for side in ids:
        joined = HotKeys.of(pairs, [side]).join(
            joined, sets.select("set", "tags").toDF(side, f"{side}_tags")
        )
    return joined.select(
        *_PAIR,
        F.size(F.array_intersect("longer_tags", "shorter_tags")).alias("shared_tags"),
    )


def _find_long_set_pairs(
    sets: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    num_partitions: int,
) -> DataFrame:
    """Return pairs involving a long set, including each query's top ``candidates`` above its threshold ``to_beat``.

    Uses prefix filtering: tags are sorted rarest first, so the overlap of two sets is at most the shorter of their
    suffixes at the first shared tag. That bound prunes whole groups before any pair is generated. The remaining
    groups are compared exhaustively, block by block.
    """
    prefixes = _build_tag_suffixes(queries).filter(
        F.col("left") / F.col("size") > F.col("to_beat")
    )
    has_long_set = F.greatest("size", "related_size") > _SHORT_SET
    is_candidate = has_long_set & _can_exceed_threshold(
        F.least("left", "related_left"), F.col("related_size")
    )
    is_inline = F.col("left") <= _CARRIED_TAGS
    inline_matches = _compare_suffixes(
        prefixes.filter(is_inline),
        candidates.filter(is_inline),
        is_candidate,
        lambda rows: top_matches_by_counting(rows, count),
        num_partitions,
    )
    if sets.filter(F.col("size") > _CARRIED_TAGS).isEmpty():
        return inline_matches
    related = _add_related_prefix(candidates)
    sides = [
        (related, prefixes.filter(~is_inline)),
        (
            prefixes.filter(is_inline),
            _add_related_prefix(candidates.filter(~is_inline)),
        ),
    ]
    oversized_pairs = union_all(
        HotKeys.of(large, ["tag"]).join(large, small) for large, small in sides
    )
    overlaps = _with_shared_tag_count(
        oversized_pairs.filter(is_candidate & (F.col("set") != F.col("related_set"))),
        sets,
    )
    oversized_matches = top_n_per_key(
        overlaps, ["set"], [_jaccard(F.col("shared_tags")).desc(), "related_set"], count
    )
    return inline_matches.unionByName(oversized_matches.drop("position"))


def _with_similarity_threshold(
    sets: DataFrame, top_matches: DataFrame, count: int
) -> DataFrame:
    thresholds = top_matches.filter(F.col("position") == count).select("set", "to_beat")
    return sets.drop("to_beat").join(thresholds, "set", "left").fillna(0.0, ["to_beat"])


def _find_similar_sets(sets: DataFrame, count: int, num_partitions: int) -> DataFrame:
    """Return the ``count`` most similar other sets for each set."""
    is_short = F.col("size") <= _SHORT_SET
    short_suffixes = _build_tag_suffixes(sets.filter(is_short))
    # Identical suffixes have the same overlap with any other set, so only the smallest sets can be top matches.
    short_candidates = materialize(
        top_n_per_key(short_suffixes, ["tag", "tail"], ["size", "set"], count + 1).drop(
            "position"
        )
    )
    short_queries = short_suffixes.withColumn("to_beat", F.lit(0.0))
    top_matches = _best(
        _compare_suffixes(
            short_queries,
            short_candidates,
            F.lit(True),
            lambda rows: top_matches_by_subsets(rows, count),
            num_partitions,
        ),
        count,
        num_partitions,
    )
    if sets.filter(~is_short).isEmpty():
        return top_matches

    # Most short sets already have matches that no long set can beat, so drop them from the query side.
    may_improve = _can_exceed_threshold(F.col("size"), F.lit(_SHORT_SET + 1))
    queries = materialize(
        _with_similarity_threshold(sets, top_matches, count).filter(may_improve)
    )
    final_matches = top_matches.filter(~may_improve)
    top_matches = top_matches.filter(may_improve)
    # Compare a few sets per (tag, size, suffix length) first to raise the thresholds, pruning most other pairs.
    seed_candidates = materialize(
        top_n_per_key(
            _build_tag_suffixes(sets), ["tag", "size", "left"], ["set"], count + 1
        ).drop("position")
    )
    top_matches = _best(
        union_all(
            [
                top_matches,
                _find_long_set_pairs(
                    sets, queries, seed_candidates, count, num_partitions
                ),
            ]
        ),
        count,
        num_partitions,
    )
    queries = materialize(_with_similarity_threshold(queries, top_matches, count))
    all_candidates = short_candidates.unionByName(
        _build_tag_suffixes(sets.filter(~is_short))
    )
    top_matches = _best(
        union_all(
            [
                top_matches,
                _find_long_set_pairs(
                    sets, queries, all_candidates, count, num_partitions
                ),
            ]
        ),
        count,
        num_partitions,
    )
    return final_matches.unionByName(top_matches)


def _build_tag_lists(uses: DataFrame) -> DataFrame:
    """Return posts that share a tag: ``size`` counts all their tags; ``tags`` holds the shared tags' ids, rarest first."""
    shared_tag_counts = materialize(
        uses.groupBy("tag").count().filter(F.col("count") > 1)
    )
    tag_ids = materialize(
        shared_tag_counts.orderBy("count", "tag").select(
            "tag", F.monotonically_increasing_id().alias("number")
        )
    )
    by_post = (
        HotKeys.from_sizes(shared_tag_counts).join(uses, tag_ids, "left").groupBy("ind")
    )
    tag_lists = by_post.agg(
        F.sort_array(F.collect_list("number")).alias("tags"),
        F.count("*").cast("int").alias("size"),
    )
    return materialize(tag_lists.filter(F.size("tags") > 0))


@stored_result
def related_posts(pins: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` most similar posts, ranked by ``position``, for each post that shares a tag.

    ``similarity`` is the Jaccard index of the two tag sets. No omitted post is more similar than a returned one.
    Ties at the cutoff that involve a long tag list are not necessarily broken by lowest id. The cost is quadratic
    in the number of distinct long lists made up of the same common tags.
    """
    post_tags, metrics = materialize_with_metrics(
        explode_tags(identified(pins), "ind").distinct(), uses=F.count("*")
    )
    num_partitions = max(
        shuffle_partitions(pins.sparkSession), metrics["uses"] // _USES_PER_TASK
    )
    tag_lists = _build_tag_lists(post_tags)
    has_unique_tag = F.col("size") > F.size("tags")
    grouped_posts = with_group_aggregates(
        tag_lists.filter(~has_unique_tag), ["tags"], F.min("ind").alias("set")
    )
    posts = materialize(
        grouped_posts.unionByName(
            tag_lists.filter(has_unique_tag).withColumn("set", F.col("ind"))
        )
    )
    sets = posts.filter(F.col("ind") == F.col("set")).select("set", "tags", "size")
    members = posts.select("set", "ind")

    columns = ["set", "related_set", "shared_tags", "similarity"]
    self_matches = sets.select("set", "set", "size", F.lit(1.0)).toDF(*columns)
    similar_sets = (
        _find_similar_sets(sets, count, num_partitions)
        .select(*columns)
        .unionByName(self_matches)
    )
    lowest_id_members = _add_related_prefix(
        top_n_per_key(members, ["set"], ["ind"], count + 1).drop("position")
    )
    order = [F.desc("similarity"), "related_ind"]
    # Keep one extra match, because a post may appear among the top matches of its own set.
    top_posts = top_n_per_key(
        HotKeys.of(similar_sets, ["related_set"]).join(similar_sets, lowest_id_members),
        ["set"],
        order,
        count + 1,
    )
    ranked_matches = F.sort_array(
        F.collect_list(F.struct("position", "related_ind", "shared_tags", "similarity"))
    )
    posts_with_matches = HotKeys.of(members, ["set"]).join(
        members, top_posts.groupBy("set").agg(ranked_matches.alias("offers"))
    )
    non_self_matches = F.slice(
        F.filter("offers", lambda match: match["related_ind"] != F.col("ind")), 1, count
    )
    top_matches = posts_with_matches.select(
        "ind", F.posexplode(non_self_matches).alias("place", "offer")
    )
    position = (F.col("place") + 1).alias("position")
    return top_matches.select(
        "ind", position, "offer.related_ind", "offer.shared_tags", "offer.similarity"
    )
