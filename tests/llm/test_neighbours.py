import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.llm import queries
from corkboard.llm.corpus import Corpus
from corkboard.llm.neighbours import NeighbourGraph
from tests.support import assert_same_rows, collect_rows, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, query_rows, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    neighbours = []
    for query_id, vector in query_rows:
        scores = (matrix * vector).sum(axis=1)
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual, ground_truth) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ground_truth}
    hits = [
        (score, scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in scores
    ]
    assert len(actual) == len(ground_truth) and all(
        score == pytest.approx(exact, abs=1e-12) for score, exact in hits
    )
    return len(hits) / len(ground_truth)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0]),
        (3, [3.0, 0.0]),
        *((vec_id, [0.5, 0.5]) for vec_id in range(10, 14)),
    ]
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0.0, 0.0]),
        (23, [None, 1.0]),
        (24, [math.nan, 1.0]),
        (25, [-math.inf, 1.0]),
    ]
    rows = [
        *valid_rows[1:],
        valid_rows[1],
        (1, [1.0]),
        (1, [-5.0, 0.0]),
        (None, [9.0, 9.0]),
        *invalid_rows,
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).withColumns(
        {"node": F.lit(0), "score": F.lit(0)}
    )
    assert_same_rows(
        NeighbourGraph.build(vectors_df).search(vectors_df),
        brute_force_neighbours(valid_rows, valid_rows, 20),
    )


def test_empty_index_returns_no_neighbours(spark):
    graph = NeighbourGraph.build(table(spark, [], VECTOR_SCHEMA))
    query_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    neighbours_df = graph.search(query_df)
    assert neighbours_df.count() == 0 and graph.recall(query_df, neighbours_df) == 1


def test_recall_for_unseen_queries_with_duplicates_dense_cluster_and_varying_norms(
    spark,
):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, size=(2000, 1))
    cluster = random_vectors[0] + rng.normal(size=(1000, 16)) / 50
    duplicates = np.tile(random_vectors[1], (1500, 1))
    rows = list(enumerate(np.vstack([random_vectors, cluster, duplicates]).tolist()))
    query_rows = list(
        enumerate(
            [*rng.normal(size=(60, 16)).tolist(), *random_vectors[:2].tolist()], 10_000
        )
    )
    graph = NeighbourGraph.build(table(spark, rows, VECTOR_SCHEMA))
    neighbours_df = graph.search(table(spark, query_rows, VECTOR_SCHEMA), count=10)
    recall = compute_recall(
        collect_rows(neighbours_df), brute_force_neighbours(rows, query_rows, 10)
    )
    assert recall >= 0.9 and graph.recall(
        table(spark, query_rows, VECTOR_SCHEMA), neighbours_df, count=10
    ) == pytest.approx(recall)


def test_recall_on_sample_embeddings(spark, datasets):
    rows = collect_rows(
        Corpus(spark, datasets["sf0.1"]).embeddings(), "vec_id", "embedding"
    )
    ground_truth = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    assert (
        compute_recall(
            collect_rows(queries.nearest_neighbours(spark, datasets["sf0.1"])),
            ground_truth,
        )
        >= 0.95
    )
