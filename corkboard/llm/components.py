"""Connected components for near-duplicate graphs, which consist mostly of star-shaped clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import map_batches
from corkboard.operators.graphs import connected_components
from corkboard.operators.joins import HotKeys
from corkboard.sources.scratch import materialize_with_metrics


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Map each node in a partition to the smallest node reachable through that partition's edges."""
    if edge_batches := [np.column_stack(batch.columns) for batch in batches]:
        nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
        edges = edges.reshape(-1, 2)
        roots = np.arange(len(nodes))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
        yield [nodes, nodes[roots]]


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in a materialized edge list of two integer columns.

    Each task first contracts about ``edges_per_task`` edges in memory, so the iterative ``connected_components``
    only has to merge components that span partitions.
    """
    local_roots = map_batches(
        edges.coalesce(edges.count() // edges_per_task + 1),
        _find_local_roots,
        "node bigint, root bigint",
    )
    nodes = local_roots.groupBy("node").agg(
        F.min("root").alias("src"), F.collect_set("root").alias("roots")
    )
    nodes, metrics = materialize_with_metrics(
        nodes, ties=F.count_if(F.size("roots") > 1)
    )
    if not metrics["ties"]:
        return nodes.select("node", F.col("src").alias("component"))
    root_components = connected_components(
        nodes.select("src", F.explode("roots").alias("dst"))
    ).toDF("src", "component")
    labelled_nodes = HotKeys.of(nodes, ["src"]).join(
        nodes.drop("roots"), root_components, "left"
    )
    return labelled_nodes.select(
        "node", F.coalesce("component", "src").alias("component")
    )
