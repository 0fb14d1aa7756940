"""Nearest neighbours by inner product: a graph built by NN-descent (Dong et al., 2011), searched greedily.

``vectors`` and ``queries`` have a ``vec_id`` and an ``embedding``. A row takes no part if its id is null or its
vector is null, zero or has a null or non-finite component. Of rows that share an id the greatest vector counts,
and a short vector is read as if it ended in zeros. Equal vectors are one node, however many rows have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import map_batches, map_slices
from corkboard.llm.vector_lists import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    Matches,
    merge_candidates,
    to_neighbour_list_columns,
    to_matrix,
    to_candidate_columns,
    to_records,
    make_new_links,
    serialize_records,
    deserialize_records,
    inner_products,
    record_type,
)
from corkboard.operators.joins import ROWS_PER_TASK, HotKeys, detect_hot_keys
from corkboard.operators.ranking import top_n_per_key
from corkboard.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# The first graph comes from this many random partitions of the space, into cells of about this many nodes.
_PARTITIONS, _CELL_NODES = 6, 200

# The best matches that a node is offered from each circle that it is in.
_CANDIDATES_PER_NEIGHBOURHOOD = 4

# Every search scores this many nodes to begin with. It follows the best few, and then more at each step.
_ENTRY_NODES = 64
_FOLLOWED_FIRST = 4
_FOLLOWED_GROWTH = 8

_QUERIES_PER_BLOCK = 4096


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` in double precision and its hash, ``node``, for the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    rows = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    distinct = rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )
    return distinct.withColumn("node", F.xxhash64("vector"))


def _match_within_group(members: np.ndarray, hub: int | None, offers: int) -> Matches:
    """For each member its best few of the others that pass its bar. The hub is offered all that pass."""
    scores = inner_products(members, members)
    np.fill_diagonal(scores, -np.inf)
    place = -min(offers, len(members))
    least = np.where(
        members["id"] == hub, -np.inf, np.partition(scores, place, axis=1)[:, place]
    )
    rows, columns = np.nonzero(
        (scores >= least[:, None]) & (scores > members["bar"][:, None])
    )
    return members["id"][rows], members["id"][columns], scores[rows, columns]


def _run_local_join(
    graph: DataFrame, groups: DataFrame, kind: np.dtype, degree: int, offers: int
) -> DataFrame:
    """The graph after the ``members`` of each group have been compared with each other."""

    def compare(hubs: pa.Array, column: pa.Array) -> list:
        members, bounds = deserialize_records(column, kind)
        each = zip(hubs.to_pylist(), pairwise(bounds), strict=True)
        return to_candidate_columns(
            (
                _match_within_group(members[start:end], hub, offers)
                for hub, (start, end) in each
            ),
            degree,
        )

    return merge_candidates(
        graph,
        map_slices(groups.select("hub", "members"), compare, CANDIDATES_SCHEMA),
        kind,
        degree,
        follow=degree,
    )


@stored_result
def _build_initial_graph(
    points: DataFrame, nodes: int, dimensions: int, degree: int
) -> DataFrame:
    """Link each node to the best of those on its side of some random hyperplanes. Crowded cells are split."""
    planes = max(0, round(math.log2(max(nodes, 1) / _CELL_NODES)))
    normals = np.random.default_rng(0).normal(size=(dimensions, _PARTITIONS * planes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            matrix = to_matrix(batch["vector"], dimensions)
            cells = (matrix @ normals > 0).reshape(len(batch), _PARTITIONS, planes) @ (
                1 << np.arange(planes)
            )
            # One partition ignores the vectors, so that even an outlier has company.
            cells[:, 0] = batch["node"].to_numpy() % (1 << planes)
            yield [
                batch["node"],
                serialize_records(to_records(batch["node"], matrix)),
                cells.tolist(),
            ]

    distinct = points.select("node", "vector").dropDuplicates(["node"])
    placed = materialize(
        map_batches(distinct, place, "id bigint, record binary, cells array<bigint>")
    )
    members = placed.select(
        "id", "record", F.posexplode("cells").alias("layer", "cell")
    )
    cell = ["layer", "cell"]
    sizes, crowded = detect_hot_keys(members.groupBy(*cell).count(), cell)
    part = F.pmod(
        F.xxhash64("id", "layer"), F.ceil(F.col("count") / (1.5 * _CELL_NODES))
    )
    groups = (
        crowded.join(members, sizes)
        .groupBy(*cell, part)
        .agg(F.listagg("record").alias("members"))
    )
    unlinked = placed.withColumn("links", F.lit(b""))
    no_hub = F.lit(None).cast("bigint")
    return _run_local_join(
        unlinked,
        groups.withColumn("hub", no_hub),
        record_type(dimensions),
        degree,
        degree // 2 + 1,
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """For each node as ``hub``, the records of itself, its neighbours and a sample of those whose neighbour it is."""
    edges = graph.select(F.col("id").alias("hub"), F.explode("nodes").alias("id"))
    own = graph.select(F.col("id").alias("hub"), "id", F.lit(0).alias("turn"))
    around = own.union(edges.select("hub", "id", F.lit(1))).union(
        edges.select("id", "hub", F.lit(2))
    )
    chosen = (
        top_n_per_key(
            around, ["hub"], ["turn", F.xxhash64("hub", "id")], 2 * degree + 1
        )
        .select("hub", "id")
        .distinct()
    )
    members = HotKeys.of(edges, ["id"]).join(chosen, graph.select("id", "record"))
    return members.groupBy("hub").agg(F.listagg("record").alias("members"))


@stored_result
def _run_nn_descent(
    points: DataFrame, nodes: int, dimensions: int, degree: int, tolerance: float
) -> DataFrame:
    graph = _build_initial_graph(points, nodes, dimensions, degree)
    while True:
        better = _run_local_join(
            graph,
            _build_neighbourhoods(graph, degree),
            record_type(dimensions),
            degree,
            _CANDIDATES_PER_NEIGHBOURHOOD,
        )
        better, links = materialize_with_metrics(
            better, new=F.sum(F.size("fresh")), all=F.sum(F.size("nodes"))
        )
        drop_materialized(graph)
        graph = better
        if (links["new"] or 0) <= tolerance * (links["all"] or 0):
            return _build_neighbourhoods(graph, degree)


def _rank_hits(hits: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of each query's hits other than itself, by their exact score."""
    terms = F.zip_with(
        "asked", "vector", lambda one, other: F.coalesce(one * other, F.lit(0.0))
    )
    score = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    scored = hits.filter(F.col("vec_id") != F.col("query_id")).select(
        "query_id", "vec_id", score.alias("score")
    )
    best = top_n_per_key(scored, ["query_id"], [F.desc("score"), "vec_id"], count)
    return best.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class NeighbourGraph:
    """An index of every usable vector: the ``points``, and the ``circles`` of neighbours around each node.

    Both are tables in scratch space. Write them out to keep the index beyond the application.
    """

    points: DataFrame
    circles: DataFrame
    nodes: int
    dimensions: int

    @classmethod
    def build(
        cls, vectors: DataFrame, degree: int = 32, tolerance: float = 0.2
    ) -> NeighbourGraph:
        """Give each node ``degree`` neighbours, by introducing every node's neighbours to each other.

        That is repeated until a pass replaces no more than the share ``tolerance`` of the links. A search
        needs good neighbours, not the very best, so passes beyond the default add next to nothing to recall.
        """
        points, found = materialize_with_metrics(
            prepare_vectors(vectors),
            nodes=F.approx_count_distinct("node"),
            dimensions=F.max(F.size("vector")),
        )
        shape = found["nodes"], found["dimensions"] or 1
        return cls(points, _run_nn_descent(points, *shape, degree, tolerance), *shape)

    @stored_result
    def search(
        self, queries: DataFrame, count: int = 20, beam: int | None = None
    ) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's ``count`` nearest rows found.

        A query never finds the row with its own id, and ties go to the smaller id. Each query keeps its best
        ``beam`` nodes and steps on to their neighbours, all queries in one join, until no step improves its
        leading nodes. By default the beam grows with the cube root of the index. Check it with ``recall``.
        """
        beam = max(beam or round(7 * self.nodes ** (1 / 3)), 2 * count + 2)
        kind = record_type(self.dimensions)
        follow = _FOLLOWED_FIRST
        asked = materialize(prepare_vectors(queries))
        is_moving = F.coalesce(
            F.array_position("nodes", F.get("fresh", 0)) <= 2 * count, F.lit(False)
        )
        lists, found = materialize_with_metrics(
            self._enter(asked, beam, count), moving=F.count("*")
        )
        while found["moving"]:
            follow = min(beam, follow * _FOLLOWED_GROWTH)
            offers = self._step(lists.filter("is_moving"), found["moving"], beam)
            stepped = merge_candidates(lists, offers, kind, beam, follow).withColumn(
                "is_moving", is_moving
            )
            stepped, found = materialize_with_metrics(
                stepped, moving=F.count_if("is_moving")
            )
            drop_materialized(lists)
            lists = stepped

        leaders = lists.select(
            F.col("id").alias("query_id"),
            F.explode(F.slice("nodes", 1, 2 * count)).alias("node"),
        )
        rows = HotKeys.of(leaders, ["node"]).join(
            leaders, top_n_per_key(self.points, ["node"], ["vec_id"], count + 1)
        )
        return _rank_hits(
            rows.join(
                asked.select("vec_id", "vector").toDF("query_id", "asked"), "query_id"
            ),
            count,
        )

    def _enter(self, asked: DataFrame, beam: int, count: int) -> DataFrame:
        """Each query's first list, from a fixed few nodes. It also follows the node that equals it, if any does."""
        dimensions = self.dimensions
        few = (
            self.points.select("node", "vector")
            .dropDuplicates(["node"])
            .orderBy("node")
        )
        nodes, vectors = (
            part.combine_chunks()
            for part in few.limit(max(_ENTRY_NODES, count + 1)).toArrow().columns
        )
        entries = to_records(nodes, to_matrix(vectors, dimensions))

        def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                records = to_records(
                    batch["vec_id"], to_matrix(batch["vector"], dimensions)
                )
                links = make_new_links(
                    np.tile(entries["id"], len(records)),
                    inner_products(records, entries).ravel(),
                )
                yield [
                    *to_neighbour_list_columns(
                        records, links, len(entries), beam, _FOLLOWED_FIRST
                    ),
                    batch["node"],
                ]

        lists = map_batches(asked, enter, f"{NEIGHBOUR_LISTS_SCHEMA}, node bigint")
        return lists.withColumns(
            {"fresh": F.array_append("fresh", F.col("node")), "is_moving": F.lit(True)}
        )

    def _step(self, lists: DataFrame, queries: int, beam: int) -> DataFrame:
        """What the circles of its fresh nodes offer each query. A node meets its visitors block by block."""
        kind = record_type(self.dimensions)

        def matches(visitors: np.ndarray, members: np.ndarray) -> Matches:
            scores = inner_products(visitors, members)
            rows, columns = np.nonzero(scores > visitors["bar"][:, None])
            return visitors["id"][rows], members["id"][columns], scores[rows, columns]

        def score(sizes: pa.Array, column: pa.Array) -> list:
            records, bounds = deserialize_records(column, kind)
            each = zip(
                bounds[:-1], bounds[:-1] + sizes.to_numpy(), bounds[1:], strict=True
            )
            return to_candidate_columns(
                (
                    matches(records[start:middle], records[middle:end])
                    for start, middle, end in each
                ),
                beam,
            )

        visits = lists.select("id", "record", F.explode("fresh").alias("hub"))
        block = F.pmod(
            F.xxhash64("id"), F.lit(queries // _QUERIES_PER_BLOCK + 1)
        ).alias("block")
        blocks = visits.groupBy("hub", block).agg(
            F.count("*").alias("size"), F.listagg("record").alias("visitors")
        )
        popular = (
            HotKeys.of(visits, ["hub"]) if queries > ROWS_PER_TASK else HotKeys(["hub"])
        )
        met = popular.join(blocks, self.circles)
        return map_slices(
            met.select("size", F.concat("visitors", "members")),
            score,
            CANDIDATES_SCHEMA,
        )

    def recall(
        self,
        queries: DataFrame,
        found: DataFrame,
        count: int = 20,
        sample_rows: int = 256,
    ) -> float:
        """The share of the true ``count`` nearest rows that a search has ``found``, by brute force over all rows.

        It is measured on at most ``sample_rows`` of the queries, and is 1 if there is nothing to find.
        """
        dimensions = self.dimensions
        sample = (
            prepare_vectors(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_rows)
            .select("vec_id", "vector")
        )
        ids, vectors = (part.combine_chunks() for part in sample.toArrow().columns)
        ids, asked = ids.to_numpy(), to_matrix(vectors, dimensions)

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in (batch.sort_by("vec_id") for batch in batches):
                best = np.argsort(
                    -asked @ to_matrix(batch["vector"], dimensions).T, kind="stable"
                )[:, : count + 1]
                yield [
                    np.repeat(ids, best.shape[1]),
                    *batch.select(["vec_id", "vector"]).take(best.ravel()).columns,
                ]

        hits = map_batches(
            self.points, nearest, "query_id bigint, vec_id bigint, vector array<double>"
        )
        truth = _rank_hits(
            hits.join(F.broadcast(sample.toDF("query_id", "asked")), "query_id"), count
        )
        compared = truth.select("query_id", "vec_id").join(
            found, ["query_id", "vec_id"], "left"
        )
        return compared.agg(
            F.coalesce(F.avg(F.isnotnull("rank").cast("int")), F.lit(1.0))
        ).first()[0]
