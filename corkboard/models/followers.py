"""Impute follower counts that are missing because of errors."""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import utc_year
from corkboard.operators.joins import HotKeys
from corkboard.sources.scratch import materialize_with_metrics

_FEATURE_BUCKETS = 512
_RIDGE_PENALTY = 0.01
_AGE_BUCKET_WIDTH = 5

# Shrinks each account's offset towards zero, as if it had this many extra posts with zero residual.
_PRIOR_POSTS = 0.1

_MAX_LOG_COUNT = math.log(2**31)


def estimate_followers(posts: DataFrame, held_out: Column) -> DataFrame:
    """Return ``ind``, ``follower_count``, ``held_out`` and ``estimated_followers`` for each row of the wide table.

    A ridge regression of the log follower count on category, country, age, post year and sign-up year gives
    a baseline. Posts with the same sign-up timestamp nearly always belong to one account, so each estimate
    is then adjusted by that account's mean residual on its known counts.
    """
    features = {
        "category": F.col("category"),
        "country": F.col("country"),
        "post_year": utc_year(F.col("timestamp")),
        "age_band": F.floor(F.col("age") / _AGE_BUCKET_WIDTH),
        "join_year": utc_year(F.col("date_joined")),
    }
    is_training = ~held_out & (F.col("follower_count") >= 0)
    examples = posts.select(
        "ind",
        "follower_count",
        "date_joined",
        held_out.alias("held_out"),
        F.when(is_training, F.log1p("follower_count")).alias("label"),
        *(feature.cast("string").alias(name) for name, feature in features.items()),
    )
    examples, metrics = materialize_with_metrics(examples, training=F.count("label"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_FEATURE_BUCKETS
    )
    featurized = hasher.transform(examples)
    if metrics["training"]:
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        baseline = regression.fit(
            featurized.filter(F.col("label").isNotNull())
        ).transform(featurized)
    else:
        baseline = featurized.withColumn("prediction", F.lit(0.0))
    baseline = baseline.drop("features", *features)

    offset = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("label") + _PRIOR_POSTS
    )
    account_offsets = baseline.groupBy("date_joined").agg(offset.alias("offset"))
    with_offsets = HotKeys.of(examples, ["date_joined"]).join(
        baseline, account_offsets, "left"
    )
    log_count = F.col("prediction") + F.coalesce("offset", F.lit(0.0))
    estimate = F.expm1(
        F.least(F.greatest(log_count, F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    )
    return with_offsets.select(
        "ind", "follower_count", "held_out", estimate.alias("estimated_followers")
    )
