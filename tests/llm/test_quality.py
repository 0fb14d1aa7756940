import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from corkboard.llm import quality, queries
from corkboard.llm.corpus import Corpus
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, table

# Transformations that deliberately corrupt a synthetic document's words into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(f"<td>{word}</td>" for word in words),
    lambda words: " ".join(words[:6] * 30),
    lambda words: " ".join(str(zlib.crc32(word.encode())) for word in words),
]


def text_of(number: int) -> str:
    """Generate synthetic text seeded by `number`, corrupting three in every ten documents."""
    words = generate_words(number, 100 + number % 200)
    return TEXT_CORRUPTIONS[number % 4](words) if number % 10 < 3 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(spark, map(text_of, range(1500)))
    return quality.fit_quality_model(
        docs_df, docs_df.filter("doc_id % 10 > 6"), sample_rows=1000
    )


def test_detects_low_quality_text_without_negative_labels(spark, model):
    held_out_df = table(
        spark,
        [(doc_id, text_of(doc_id)) for doc_id in range(2000, 2500)],
        DOCUMENT_SCHEMA,
    )
    retained_ids = {
        doc_id
        for doc_id, _ in collect_rows(quality.drop_low_quality(held_out_df, model))
    }
    assert (
        len(retained_ids ^ {doc_id for doc_id in range(2000, 2500) if doc_id % 10 >= 3})
        <= 5
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_trusted_documents_define_positive_class(spark):
    docs_df = make_documents(spark, map(text_of, range(1500)))
    inverted_model = quality.fit_quality_model(
        docs_df, docs_df.filter("doc_id % 10 < 3 AND doc_id < 1200")
    )
    retained_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            quality.drop_low_quality(docs_df.filter("doc_id >= 1200"), inverted_model)
        )
    }
    assert (
        len(retained_ids ^ {doc_id for doc_id in range(1200, 1500) if doc_id % 10 < 3})
        <= 5
    )


def test_learns_rare_corruption_with_small_trusted_sample(spark):
    docs_df = make_documents(spark, map(text_of, range(1500)))
    trusted_df = docs_df.filter("doc_id % 10 > 6")
    # Deliberately corrupted synthetic text: the only document containing control characters.
    outlier_df = table(
        spark, [(1500, text_of(9).replace("a", "\x01", 12))], DOCUMENT_SCHEMA
    )
    models = [
        quality.fit_quality_model(train_df, trusted_df, sample_rows=100)
        for train_df in (docs_df, docs_df.union(outlier_df))
    ]
    unseen_score, seen_score = (
        quality.score_quality(outlier_df, model).first().score for model in models
    )
    assert seen_score < unseen_score


def test_distributed_fit_matches_local_fit(spark, model, monkeypatch):
    monkeypatch.setattr(quality, "_LOCAL_ROWS", 0)
    docs_df = make_documents(spark, map(text_of, range(1500))).repartition(2)
    distributed_model = quality.fit_quality_model(
        docs_df, docs_df.filter("doc_id % 10 > 6"), sample_rows=1000
    )
    assert distributed_model.prior == pytest.approx(model.prior)
    assert distributed_model.weights == pytest.approx(model.weights, abs=1e-4)


@pytest.mark.parametrize(
    "texts",
    [[], [text_of(9)], [*EDGE_CASE_TEXTS, *map(text_of, range(200))] * 2],
    ids=len,
)
def test_sparse_basis_is_smaller_and_matches_dense_products(texts):
    features = quality.extract_text_features(
        pa.array([*map(text_of, range(9, 500, 10)), *texts])
    )
    dense_basis = quality._expand_basis(
        features[50:], features[:50].mean(axis=0), features[:50].std(axis=0) + 0.02
    )
    sparse_arrays = quality._to_sparse_basis(dense_basis)
    assert sum(array.nbytes for array in sparse_arrays) <= dense_basis.nbytes / 3

    sparse_basis = quality._SparseBasis(*sparse_arrays)
    rng = np.random.default_rng(0)
    gradients, weights = (rng.normal(size=size) for size in dense_basis.shape)
    assert len(sparse_basis) == len(texts)
    assert sparse_basis @ weights == pytest.approx(dense_basis @ weights, rel=1e-11)
    assert gradients @ sparse_basis == pytest.approx(gradients @ dense_basis, rel=1e-11)


@pytest.mark.parametrize("rows, tasks", [(60, 1), (160, 2)])
def test_aggregation_task_count_scales_with_corpus_size(
    spark, monkeypatch, rows, tasks
):
    monkeypatch.setattr(quality, "_LOCAL_ROWS", 0)
    monkeypatch.setattr(quality, "_ROWS_PER_CORE", 100)
    docs_df = make_documents(spark, map(text_of, range(rows))).repartition(4)
    with quality._corpus_aggregator(
        quality.store_features(docs_df), centre=0, spread=1
    ) as aggregate:
        rows_per_task = aggregate(
            lambda block, _: len(block)
            * (np.arange(4) == TaskContext.get().partitionId())
        ).sum(axis=0)
    assert rows_per_task.sum() == rows
    assert np.count_nonzero(rows_per_task) == min(
        tasks, spark.sparkContext.defaultParallelism
    )


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    gradient_fn = quality.non_negative_risk(prior=0.5)
    assert gradient_fn(np.array([2.0]), np.array([2.0]))[1] > 0
    assert gradient_fn(np.array([2.0]), np.array([-2.0]))[1] < 0


def test_long_text_is_scored_without_truncation(spark, model):
    texts = [
        text_of(9),
        f"{text_of(9)} {TEXT_CORRUPTIONS[1](generate_words(1, 200_000))}",
    ]
    assert collect_rows(
        quality.drop_low_quality(make_documents(spark, texts), model), "doc_id"
    ) == [(0,)]


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, text_of(9)]
    scores = dict(
        collect_rows(quality.score_quality(make_documents(spark, texts * 2), model))
    )
    assert all(
        0 <= scores[doc_id] == scores[doc_id + len(texts)] <= 1
        for doc_id in range(len(texts))
    )
    assert scores[0] == scores[1] == scores[2] == 0
    column_collision_df = table(
        spark, [(None, text_of(9))] * 2, DOCUMENT_SCHEMA
    ).withColumn("score", F.lit("mine"))
    assert_same_rows(
        quality.drop_low_quality(column_collision_df, model), column_collision_df
    )


def test_keeps_all_non_blank_texts_without_trusted_documents(spark):
    docs_df, empty_df = make_documents(spark, ["!!! ###", None]), make_documents(
        spark, []
    )
    assert (
        quality.fit_quality_model(docs_df, empty_df)
        is quality.fit_quality_model(empty_df, docs_df)
        is None
    )
    assert collect_rows(quality.drop_low_quality(docs_df, None), "doc_id") == [(0,)]
    assert quality.score_quality(empty_df, None).count() == 0


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, *map(text_of, range(20))]], ids=len
)
def test_stored_feature_scores_match_text_scores(spark, model, texts):
    docs_df = table(
        spark,
        [(doc_id, text) for text in texts for doc_id in (None, 1, 1)],
        DOCUMENT_SCHEMA,
    )
    stored_features = quality.store_features(docs_df)
    for scoring_model in (model, None):
        feature_scores, text_scores = (
            Counter(collect_rows(quality.score_quality(source, scoring_model)))
            for source in (stored_features, docs_df)
        )
        assert (
            feature_scores == text_scores
            and text_scores.total() == stored_features.count == 3 * len(texts)
        )


def test_sampling_is_deterministic_for_duplicate_trusted_ids(spark):
    texts = [None, "", *map(text_of, [3, 3, 4, 5, 6, 7])]
    stored_features = quality.store_features(
        table(spark, [(None, "no id"), *((1, text) for text in texts)], DOCUMENT_SCHEMA)
    )
    sample = quality._sample_features(
        stored_features, table(spark, [(1,)], "doc_id bigint"), rows=6, seed=1
    )
    assert np.array_equal(
        sample,
        sorted(quality.extract_text_features(pa.array(texts)), key=np.ndarray.tobytes)[
            :6
        ],
    )


def test_fitting_and_scoring_reads_each_text_once(spark, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    docs_rdd = spark.sparkContext.parallelize(
        [(doc_id, text_of(doc_id)) for doc_id in range(50)], 2
    )
    monkeypatch.setattr(
        Corpus,
        "documents",
        lambda _: docs_rdd.map(lambda row: read_count.add(1) or row).toDF(
            DOCUMENT_SCHEMA
        ),
    )
    monkeypatch.setattr(
        Corpus,
        "labels",
        lambda _: table(spark, [(7, 1), (8, 1), (9, 1)], "doc_id long, quality int"),
    )
    assert (
        len(queries.quality_scores(spark, "unused").collect()) == read_count.value == 50
    )


def test_held_out_accuracy_on_sample_corpus(spark, datasets):
    scores_df = queries.quality_scores(spark, datasets["sf0.1"])
    labelled_rows = scores_df.join(
        Corpus(spark, datasets["sf0.1"]).labels(), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in labelled_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in labelled_rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.97
        )
