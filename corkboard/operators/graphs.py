"""Connected components, community detection and PageRank over an edge list with ``src`` and ``dst`` columns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.joins import ROWS_PER_TASK, HotKeys, union_all
from corkboard.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Number of PageRank iterations per Spark job, after which the result is materialized and checked for convergence.
_STEPS_PER_JOB = 8


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return links.select(
        F.inline(F.array(F.struct("src", "dst"), reverse_edge)),
        *links.drop("src", "dst").columns,
    )


def _node_priority(node_col: str) -> Column:
    """Return a deterministic hash-based sort key. In natural order, a path would shrink by one node per iteration."""
    return F.struct(F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("node"))


def _with_merged_component(
    df: DataFrame, column: str, mapping_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``merged_<column>``: the node's component in ``mapping_df``, or the node itself if it is unmapped."""
    lookup_df = mapping_df.select(
        F.col("node").alias("hub"), F.col("component").alias("target")
    )
    joined_df = hot_keys.join(df.withColumn("hub", F.col(column)), lookup_df, "left")
    return joined_df.select(
        *df.columns, F.coalesce("target", column).alias(f"merged_{column}")
    )


def _merge_neighbours(
    links: DataFrame, links_per_task: int
) -> tuple[DataFrame, HotKeys]:
    """Map each ``node`` to a ``component``: the minimum, by ``_node_priority``, of itself and its neighbours.

    Return the mapping along with the high-degree nodes as hot keys.
    """
    min_node = F.min(F.least(_node_priority("src"), _node_priority("dst")))["node"]
    neighbours = _symmetrize_edges(links).groupBy(F.col("src").alias("node"))
    mapping_df = neighbours.agg(
        min_node.alias("component"), F.count("*").alias("count")
    )
    mapping_df, metrics = materialize_with_metrics(
        mapping_df, most_links=F.max("count")
    )
    if metrics["most_links"] <= links_per_task:
        return mapping_df, HotKeys(["hub"])
    return mapping_df, HotKeys.from_sizes(
        mapping_df.select(F.col("node").alias("hub"), "count"), links_per_task
    )


@stored_result
def connected_components(
    links: DataFrame, links_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node, ignoring direction.

    ``component`` is an arbitrary node of the component. Each iteration contracts every node into its minimum
    neighbour and drops the resulting self-loops, so iterations get cheaper and a path of length n needs about
    log(n) of them. The contractions are then resolved in reverse order.
    """
    contractions = []
    while True:
        non_loop_df = links.filter(F.col("src") != F.col("dst"))
        undirected_df = non_loop_df.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        links, metrics = materialize_with_metrics(
            undirected_df.distinct(), links=F.count("*")
        )
        if not metrics["links"]:
            break
        mapping_df, hot_keys = _merge_neighbours(links, links_per_task)
        contractions.append((mapping_df, hot_keys))
        contracted_df = _with_merged_component(
            _with_merged_component(links, "src", mapping_df, hot_keys),
            "dst",
            mapping_df,
            hot_keys,
        )
        links = contracted_df.select("merged_src", "merged_dst").toDF("src", "dst")

    components_df = (
        contractions.pop()[0] if contractions else links.toDF("node", "component")
    )
    for mapping_df, hot_keys in reversed(contractions):
        resolved_df = _with_merged_component(
            mapping_df, "component", components_df, hot_keys
        )
        components_df = resolved_df.select(
            "node", F.col("merged_component").alias("component")
        )
    return components_df.select("node", "component")


def with_component(df: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Add each row's ``component`` and materialize the result. An isolated node is its own component."""
    labelled_df = df.join(
        connected_components(links).withColumnRenamed("node", node_col),
        node_col,
        "left",
    )
    return materialize(
        labelled_df.withColumn("component", F.coalesce("component", node_col))
    )


@stored_result
def communities(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``community`` for every linked node, using label propagation with an integer ``weight``.

    Every node starts with its own label. In each iteration it adopts the label with the highest total edge
    weight, until no label would change. Updates are synchronous, so two nodes could swap labels forever; to
    prevent that, every other iteration only allows labels whose originating node has a higher weighted degree.
    If a state still repeats, each update is from then on applied with probability 0.5, which breaks any cycle.
    """
    links = materialize(_symmetrize_edges(links.select("src", "dst", "weight")))
    hot_keys = HotKeys.of(links, ["src"])
    initial_label = F.struct(
        F.sum("weight").alias("strength"), F.col("src").alias("founder")
    )
    labels_df = links.groupBy("src").agg(initial_label.alias("community"))
    previous_df = labels_df
    seen_states = set()
    has_cycled = False
    for iteration in count():
        messages_df = hot_keys.join(links, labels_df).select(
            F.col("dst").alias("src"), "community", "weight"
        )
        votes = union_all(
            [messages_df, labels_df.withColumn("is_current", F.lit(True))]
        ).groupBy("src", "community")
        vote_totals_df = votes.agg(
            F.sum("weight").alias("weight"), F.bool_or("is_current").alias("is_current")
        )
        candidates_df = vote_totals_df.groupBy("src").agg(
            F.max(F.struct("weight", "community"))["community"].alias("wanted"),
            F.max(F.when(F.col("is_current"), F.col("community"))).alias("current"),
        )
        candidates_df, metrics = materialize_with_metrics(
            candidates_df,
            moves=F.count_if(F.col("wanted") != F.col("current")),
            state=F.bit_xor(F.xxhash64("src", "current", F.lit(iteration % 2))),
        )
        drop_materialized(previous_df)
        previous_df = candidates_df
        has_cycled = has_cycled or metrics["state"] in seen_states
        seen_states.add(metrics["state"])
        next_label = (
            F.col("wanted") if iteration % 2 else F.greatest("wanted", "current")
        )
        if has_cycled:
            next_label = F.when(
                F.xxhash64("src", F.lit(iteration)) < 0, F.col("wanted")
            ).otherwise(F.col("current"))
        labels_df = candidates_df.select("src", next_label.alias("community"))
        if not metrics["moves"]:
            break
    return labels_df.select("src", "community.founder").toDF("node", "community")


@stored_result
def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``node``, ``links_in`` and ``score`` for every endpoint of the distinct ``links``. Scores sum to 1.

    In each iteration a node distributes ``damping`` of its score over its outgoing edges, and the remaining
    mass is spread uniformly. This teleport term needs a global sum, so it is computed once per job rather than
    per iteration, which gives the same fixed point. Iteration stops once the L1 error is below ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    links = materialize(links.select("src", "dst"))
    hot_keys = HotKeys.of(links, ["src"])
    weighted_df = materialize(
        hot_keys.join(
            links, links.groupBy("src").agg((damping / F.count("*")).alias("share"))
        )
    )

    endpoints = links.select(
        F.posexplode(F.array("src", "dst")).alias("is_dst", "node")
    ).groupBy("node")
    nodes_df = endpoints.agg(
        F.sum("is_dst").alias("links_in"), (F.min("is_dst") == 0).alias("has_links_out")
    )
    metric_exprs = {
        "nodes": F.count("*"),
        "score": F.sum("score"),
        "passed_on": F.sum(F.when(F.col("has_links_out"), damping * F.col("score"))),
        "change": F.sum(F.abs(F.col("score") - F.col("previous"))),
    }
    ranks_df, metrics = materialize_with_metrics(
        nodes_df.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)}),
        **metric_exprs,
    )

    # The remaining error is bounded by a geometric series that starts with the latest change.
    while (
        metrics["nodes"]
        and 2 * metrics["change"] * damping / (1 - damping)
        > tolerance * metrics["score"]
    ):
        teleport_df = ranks_df.select(
            "node",
            F.lit((metrics["score"] - metrics["passed_on"]) / metrics["nodes"]).alias(
                "score"
            ),
        )
        scores_df = ranks_df.select("node", "score")
        for _ in range(_STEPS_PER_JOB):
            previous_df = scores_df
            contribs_df = hot_keys.join(
                weighted_df, previous_df.toDF("src", "score")
            ).select("dst", F.col("score") * F.col("share"))
            scores_df = (
                teleport_df.union(contribs_df)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        updated_df = scores_df.join(previous_df.toDF("node", "previous"), "node").join(
            ranks_df.drop("score", "previous"), "node"
        )
        ranks_df, metrics = materialize_with_metrics(updated_df, **metric_exprs)
    return ranks_df.select(
        "node", "links_in", (F.col("score") / F.lit(metrics["score"])).alias("score")
    )
