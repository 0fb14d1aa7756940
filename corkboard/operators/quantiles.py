"""Weighted quantiles, where a value's weight is its number of occurrences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.operators.ranking import with_running_total

# Splits the 32-bit integer range into 65,536 buckets of 65,536 values each.
_BUCKET_BITS = 16

# Beyond 32 bits the buckets are log-scaled, so covering the 64-bit range only doubles the bucket count.
_BUCKETS_PER_DOUBLING = 1024


def value_bucket(value: Column) -> Column:
    """Map an integer to one of about 131,000 buckets. The mapping is monotonically non-decreasing."""
    linear_bucket = F.shiftright(value, _BUCKET_BITS)
    max_linear = 2 ** (31 - _BUCKET_BITS)
    log_bucket = F.signum(linear_bucket) * F.floor(
        max_linear + _BUCKETS_PER_DOUBLING * F.log2(F.abs(linear_bucket) / max_linear)
    )
    return F.when(F.abs(linear_bucket) <= max_linear, linear_bucket).otherwise(
        log_bucket.cast("int")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``known_counts`` and each named quantile of an integer column per key, with linear interpolation.

    Null values are ignored; a key with only nulls gets null quantiles. Spark's built-in ``percentile`` holds
    all distinct values of a key in one task's memory. Here a task gets either the bucket totals of a key or the
    distinct values of one bucket: at most 65,536, or beyond 32 bits those within 0.07% of each other.
    """
    non_null_weight = F.sum(
        F.when(F.col(value_col).isNotNull(), F.col(weight_col)).otherwise(0)
    )
    histogram_df = df.groupBy(*keys, value_col).agg(non_null_weight.alias(weight_col))
    ranked_df = with_running_total(
        histogram_df,
        keys,
        value_bucket(F.col(value_col)),
        [value_col],
        F.col(weight_col),
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("weight_before") <= rank, F.col(value_col))).cast(
            "double"
        )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("total_weight") - 1) * F.lit(Decimal(str(probability)))
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max((rank - F.floor(rank)).cast("double"))

    return ranked_df.groupBy(*keys).agg(
        F.max("total_weight").alias("known_counts"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def approximate_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    rank_error: float = 0.005,
) -> DataFrame:
    """Compute the exact ``known_counts`` and an approximate ``median`` per key, within ``rank_error`` in rank.

    Only bounded-size sketches are shuffled. Spark's quantile sketch doesn't support weights, so each weight
    is decomposed into powers of two, with one sketch per power. Evenly spaced quantiles of these sketches
    (at most 63) then approximate the key's distribution.
    """
    num_points = round(1 / rank_error)
    bits_df = df.withColumn(
        "_bit", F.explode(F.sequence(F.lit(0), F.length(F.bin(weight_col)) - 1))
    )
    probabilities = F.lit([(i + 0.5) / num_points for i in range(num_points)])
    sketches_df = (
        bits_df.filter(F.getbit(weight_col, "_bit") == 1)
        .groupBy(*keys, "_bit")
        .agg(
            F.count(value_col).alias("_values"),
            F.percentile_approx(value_col, probabilities, 10 * num_points).alias(
                "_points"
            ),
        )
        .withColumn("_weight", F.expr("shiftleft(_values, _bit)"))
    )
    key_window = Window.partitionBy(*keys)
    summary_df = sketches_df.withColumn(
        "known_counts", F.sum("_weight").over(key_window)
    ).withColumn("_point", F.explode_outer("_points"))
    cumulative_weight = F.sum(F.col("_weight") / num_points).over(
        key_window.orderBy("_point")
    )
    upper_half_df = summary_df.withColumn(
        "_point",
        F.when(cumulative_weight >= F.col("known_counts") / 2, F.col("_point")),
    )
    return upper_half_df.groupBy(*keys, "known_counts").agg(
        F.min("_point").cast("double").alias("median")
    )
