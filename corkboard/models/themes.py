"""Topic modeling for post titles and descriptions.

A post has about fifteen words, too few for latent Dirichlet allocation to separate its topics. This module
uses the standard short-text model, a mixture of multinomials: a post's words are drawn partly from one topic
and partly from a background distribution. It is fitted by expectation-maximization (EM). In each iteration,
tasks compute the topic posteriors of their posts and Spark sums the expected counts by word.

Words are hashed into a fixed number of buckets, which bounds the model size without dropping any words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.text import split_words
from corkboard.operators.ranking import top_n_per_key
from corkboard.operators.sampling import SEED
from corkboard.sources.scratch import materialize

# The model is sent to every task and has one weight per topic and non-empty bucket: at most 40 MiB for 20 topics.
WORD_BUCKETS = 2**18

# Fraction of a post's words drawn from the background distribution, regardless of topic.
_BACKGROUND_WEIGHT = 0.5

# Words in a post aren't independent. With this correlation, 15 words have an effective sample size of about 8.
_WORD_CORRELATION = 1 / 16

_SMOOTHING = 0.001
_INFERENCE_STEPS = 10


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TopicModel:
    """Non-empty hash buckets with their background (``everyday``) and per-topic (``word_shares``) probabilities.

    ``word_shares`` has one row per topic.
    """

    buckets: Sequence[int]
    everyday: np.ndarray
    word_shares: np.ndarray

    def mixes(self, features_df: DataFrame) -> DataFrame:
        """Return ``ind``, ``words`` and the topic distribution ``theme_shares`` for each post.

        Each distribution sums to 1 and is uniform for a post without words.
        """
        e_step = self._weigher()

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, _, posteriors = e_step(batch)
                by_post = pa.FixedSizeListArray.from_arrays(
                    posteriors.T.ravel(), len(posteriors)
                )
                yield batch.select(["ind", "words"]).append_column(
                    "theme_shares", by_post.cast(pa.list_(pa.float64()))
                )

        return features_df.mapInArrow(
            predict_batches,
            "ind bigint, words array<string>, theme_shares array<double>",
        )

    def improved(self, features_df: DataFrame) -> TopicModel:
        """Run one EM iteration over the ``buckets`` of all posts and return the updated model."""
        e_step = self._weigher()
        shape = self.word_shares.shape
        topic_cols = [f"theme_{i}" for i in range(shape[0])]

        def sum_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                post_idx, word_idx, posteriors = e_step(batch)
                counts += [
                    np.bincount(word_idx, w[post_idx], shape[1])
                    for w in posteriors * batch["evidence"]
                ]
            seen = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                {"word": seen, **dict(zip(topic_cols, counts[:, seen]))}
            )

        schema = ", ".join(["word bigint", *(f"{name} double" for name in topic_cols)])
        # One row per non-empty bucket.
        partial_counts_df = features_df.select("buckets", "evidence").mapInArrow(
            sum_expected_counts, schema
        )
        word_idx, *topic_sums = (
            partial_counts_df.groupBy("word").sum(*topic_cols).toArrow()
        )
        expected_counts = np.zeros(shape)
        expected_counts[:, word_idx.to_numpy()] = [
            column.to_numpy() for column in topic_sums
        ]
        return replace(self, word_shares=self._beyond_everyday(expected_counts))

    def _beyond_everyday(self, counts: np.ndarray) -> np.ndarray:
        """Estimate the per-topic word probabilities that best fit ``counts`` when mixed with the background."""
        probs = _normalize(counts + _SMOOTHING)
        for _ in range(_INFERENCE_STEPS):
            probs = _normalize(
                counts * (1 - _BACKGROUND_WEIGHT) * probs / self._chances(probs)
                + _SMOOTHING
            )
        return probs

    def _chances(self, word_probs: np.ndarray) -> np.ndarray:
        return (
            1 - _BACKGROUND_WEIGHT
        ) * word_probs + _BACKGROUND_WEIGHT * self.everyday

    def _weigher(
        self,
    ) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build the E-step function, which maps a batch to each token's post and bucket index and the topic posteriors.

        It is a closure over arrays, so executors don't need this package installed.
        """
        buckets = pa.array(self.buckets, pa.int32())
        log_probs = np.log(self._chances(self.word_shares))

        def e_step(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            docs = batch["buckets"]
            token_weights = batch["evidence"].to_numpy()
            post_idx = docs.value_parent_indices().to_numpy()
            word_idx = pc.index_in(docs.flatten(), buckets).to_numpy()
            log_likelihood = token_weights * [
                np.bincount(post_idx, log_p[word_idx], len(docs)) for log_p in log_probs
            ]
            likelihood = np.exp(log_likelihood - log_likelihood.max(axis=0))
            return post_idx, word_idx, likelihood / likelihood.sum(axis=0)

        return e_step


def fit_topic_model(
    features_df: DataFrame, themes: int = 20, num_iterations: int = 12, seed: int = SEED
) -> TopicModel:
    """Fit a topic model on a materialized DataFrame of posts.

    ``buckets`` holds the hashes of a post's distinct words, and ``evidence`` the weight of each word.
    """
    by_bucket = features_df.select(
        F.explode("buckets").alias("bucket"), "evidence"
    ).groupBy("bucket")
    bucket_counts = dict(sorted(by_bucket.sum("evidence").collect()))
    background = _normalize(np.array(list(bucket_counts.values())))
    # Initialize topics as small perturbations of the background, so the data separates them rather than the seed.
    initial_weights = background * np.random.default_rng(seed).uniform(
        0.5, 1.5, (themes, len(background))
    )
    model = TopicModel(list(bucket_counts), background, _normalize(initial_weights))
    for _ in range(num_iterations if bucket_counts else 0):
        model = model.improved(features_df)
    return model


def _top_words(topics_df: DataFrame, themes: int, num_words: int) -> list[str]:
    """Return, for each topic, the words that best distinguish its posts from the whole corpus."""
    sizes = dict(topics_df.groupBy("main_theme").count().dropna().collect())
    topic_share = F.get(
        F.lit(
            [
                sizes.get(topic, 0) / (sum(sizes.values()) or 1)
                for topic in range(themes)
            ]
        ),
        "theme",
    )
    counts_df = (
        topics_df.select("main_theme", F.explode("words"))
        .toDF("theme", "word")
        .groupBy("theme", "word")
        .count()
    )
    expected_count = F.sum("count").over(Window.partitionBy("word")) * topic_share
    scored_df = counts_df.withColumn(
        "telling", F.col("count") * F.log(F.col("count") / expected_count)
    )
    top_rows = (
        top_n_per_key(scored_df, ["theme"], [F.desc("telling"), "word"], num_words)
        .orderBy("position")
        .collect()
    )
    return [
        " ".join(row.word for row in top_rows if row.theme == topic)
        for topic in range(themes)
    ]


def infer_description_topics(
    posts_df: DataFrame, themes: int = 20, num_words: int = 10, seed: int = SEED
) -> DataFrame:
    """Return each deduplicated pin's ``main_theme``, that topic's ``leading_words`` and all ``theme_shares``.

    ``main_theme`` and ``leading_words`` are null for a post without words.
    """
    words_df = posts_df.select(
        "ind", F.array_distinct(split_words("title", "description")).alias("words")
    )
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(WORD_BUCKETS))
    )
    token_weight = 1 / (1 + _WORD_CORRELATION * (F.size("words") - 1))
    features_df = materialize(
        words_df.withColumns({"buckets": buckets, "evidence": token_weight})
    )
    dominant_topic = (
        F.array_position("theme_shares", F.array_max("theme_shares")) - 1
    ).cast("int")
    topics_df = fit_topic_model(features_df, themes, seed=seed).mixes(features_df)
    topics_df = materialize(
        topics_df.withColumn("main_theme", F.when(F.size("words") > 0, dominant_topic))
    )
    labels = F.lit(_top_words(topics_df, themes, num_words))
    return topics_df.select(
        "ind",
        "main_theme",
        F.get(labels, "main_theme").alias("leading_words"),
        "theme_shares",
    )
