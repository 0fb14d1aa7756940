"""Predict a post's category from its title, description and tags."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import split_tags, split_words
from corkboard.operators.joins import union_all
from corkboard.session import run_concurrently, shuffle_partitions
from corkboard.sources.scratch import materialize, materialize_with_metrics

# A model is shipped to every task and has one weight per category and term bucket: 64 MiB at most.
CATEGORIES_PER_MODEL = 128
TERM_BUCKETS = 2**16

_SMOOTHING = 0.05
_PASSTHROUGH_COLUMNS = ("ind", "category", "held_out")


def _extract_terms_and_labels(posts: DataFrame, held_out: Column) -> DataFrame:
    """Extract each post's words and tags as ``terms`` and its training label as ``answer`` (null if held out)."""
    terms = F.concat(
        split_words("title", "description"), split_tags(F.ifnull("tag_list", F.lit("")))
    )
    label = F.when(~held_out, F.col("category"))
    return posts.select(
        "ind",
        "category",
        held_out.alias("held_out"),
        label.alias("answer"),
        terms.alias("terms"),
    )


def _fit_and_predict(posts: DataFrame, category_counts: Mapping[str, int]) -> DataFrame:
    """Train on the categories in ``category_counts`` and return each post's top score and category as ``guess``."""
    category_names = F.lit(list(category_counts))
    # Each term counts once per post, so that a very long description can't outweigh the tags.
    featurized = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    ).transform(posts)
    training = featurized.select(
        "features",
        (F.array_position(category_names, F.col("answer")) - 1).alias("label"),
    )
    # Every task emits a full set of weights, so cap the task count at the number of shuffle partitions.
    num_partitions = shuffle_partitions(posts.sparkSession)
    model = NaiveBayes(smoothing=_SMOOTHING, probabilityCol="").fit(
        training.filter("label >= 0").coalesce(num_partitions)
    )

    # Priors are normalised over this model's categories only; undo that so scores are comparable across models.
    log_normaliser = math.log(
        sum(category_counts.values()) + _SMOOTHING * len(category_counts)
    )
    prediction = F.struct(
        (F.array_max(vector_to_array("rawPrediction")) + log_normaliser).alias("score"),
        F.get(category_names, F.col("prediction").cast("int")).alias("category"),
    )
    return model.transform(featurized).select(
        *_PASSTHROUGH_COLUMNS, prediction.alias("guess")
    )


def predict_category(
    posts: DataFrame, held_out: Column, categories_per_model: int = CATEGORIES_PER_MODEL
) -> DataFrame:
    """Return ``ind``, ``category``, ``held_out`` and ``predicted_category`` for each of the deduplicated pins.

    The model is multinomial naive Bayes over hashed words and tags, so it trains in one pass and needs no
    vocabulary. It scores categories independently, so they are sharded across models of at most
    ``categories_per_model``. These run concurrently on the same terms table, and the top-scoring prediction wins.
    """
    examples = materialize(_extract_terms_and_labels(posts, held_out))
    category_counts = examples.dropna(subset="answer").groupBy("answer").count()
    category_counts, metrics = materialize_with_metrics(
        category_counts, categories=F.count("*")
    )

    def predict_shard(offset: int) -> DataFrame:
        shard_counts = dict(
            category_counts.orderBy("answer").offset(offset).take(categories_per_model)
        )
        return materialize(_fit_and_predict(examples, shard_counts))

    shard_offsets = range(0, metrics["categories"], categories_per_model)
    if not shard_offsets:
        return examples.select(
            *_PASSTHROUGH_COLUMNS,
            F.lit(None).cast("string").alias("predicted_category"),
        )
    predictions = union_all(
        run_concurrently(posts.sparkSession, predict_shard, shard_offsets, at_once=4)
    )
    return predictions.groupBy(*_PASSTHROUGH_COLUMNS).agg(
        F.max("guess")["category"].alias("predicted_category")
    )
