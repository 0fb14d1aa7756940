import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corkboard.llm import queries
from corkboard.llm.components import find_connected_components
from corkboard.llm.corpus import Corpus
from corkboard.llm.minhash import (
    SimilarityConfig,
    intersection_upper_bound,
    to_parity_matrix,
    to_signature_matrix,
)
from corkboard.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.brute_force import components, group_by_label
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, table


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            [f"new{rng.random()}", "other", ""]
        )
    return words


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig(shingle_words=1)

    def count_retained_pairs(shift: int) -> int:
        texts = [
            " ".join(f"{pair}w{n}" for n in range(start, start + 90))
            for pair in range(500)
            for start in (0, shift)
        ]
        signatures = to_signature_matrix(config.sketch(pa.array(texts))[2])
        return len(
            config.survivors(signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2))
        )

    assert count_retained_pairs(10) == 500 and count_retained_pairs(30) == 0


def test_lower_miss_probability_prunes_less():
    conservative = SimilarityConfig(miss_probability=1e-9)
    aggressive = SimilarityConfig(miss_probability=0.05)
    assert conservative.band_rows < aggressive.band_rows
    assert all(
        conservative.least_matches[num_compared] < min_matches
        for num_compared, min_matches in aggressive.least_matches.items()
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.01)


def test_parities_give_tight_upper_bound_on_shingle_intersection():
    config = SimilarityConfig(shingle_words=2)
    texts = [
        " ".join(apply_random_edits(generate_words(1, 300), seed, seed))
        for seed in range(40)
    ]
    shingle_sets = [config.shingles(text.encode()) for text in texts]
    parities = to_parity_matrix(pa.array(*config.parities(pa.array(texts))))
    bounds = intersection_upper_bound(
        parities[0],
        parities,
        np.array([len(shingle_sets[0]) + len(shingles) for shingles in shingle_sets]),
    )
    assert all(
        0 <= bound - len(shingle_sets[0] & shingles) <= 5
        for bound, shingles in zip(bounds, shingle_sets, strict=True)
    )


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [(i % 3 and rng.randrange(400), rng.randrange(400)) for i in range(250)]
    components_df = find_connected_components(
        table(spark, edges, "src bigint, dst bigint").repartition(6), links_per_task
    )
    assert group_by_label(collect_rows(components_df)) == set(
        map(frozenset, components(edges))
    )


def test_duplicate_classes_match_brute_force(spark):
    dense_cluster = [
        apply_random_edits(generate_words(1, 100), seed, 3 + seed % 8)
        for seed in range(150)
    ]
    chain = [generate_words(2, 600)[start : start + 100] for start in range(0, 500, 9)]
    at_threshold = [
        [f"w{n}" for n in range(start, start + 91)] for start in (0, 10, 21)
    ]
    texts = [
        *map(" ".join, [*dense_cluster, *chain, *at_threshold]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    classes_df = near_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(shingle_words=2), tile_rows=16
    )
    assert_same_rows(
        classes_df.drop("version"), brute_force.duplicate_classes(enumerate(texts), 2)
    )


def test_keeps_one_row_per_class_with_duplicate_ids_null_ids_and_column_collisions(
    spark,
):
    duplicate_text, unique_text, other_text = (
        " ".join(generate_words(seed, 40)) for seed in range(3)
    )
    rows = [
        (5, duplicate_text),
        (5, duplicate_text),
        (9, duplicate_text.upper()),
        (None, duplicate_text),
        (None, unique_text),
        (9, other_text),
        (1, None),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(7) for name in ("kept", "version", "identity")}
    )
    expected = [(5, duplicate_text), (None, unique_text), (9, other_text), (1, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, 7, 7, 7) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, datasets):
    rows = collect_rows(Corpus(spark, datasets["sf0.01"]).documents(), "doc_id", "text")
    assert_same_rows(
        queries.near_duplicates(spark, datasets["sf0.01"]),
        brute_force.duplicate_classes(rows, 2),
    )
