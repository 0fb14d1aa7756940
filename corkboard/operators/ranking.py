"""Skew-resistant max-row, top-N and running-total operators that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the max row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Implemented as an aggregate, so partial aggregation limits each task's shuffle output to one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best")
    )
    return max_df.select(*keys, "_best.*").select(*df.columns)


def argmax(value_col: str, score_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``score_col``; ties go to the first by code point."""
    sort_key = F.struct(
        (-F.col(score_col).cast("bigint")).alias("behind"),
        F.col(value_col).alias("name"),
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["name"]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so only each task's local top N is shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    weight: Column,
) -> DataFrame:
    """Add ``weight_before``, the exclusive running sum of ``weight`` per key, and the key's ``total_weight``.

    Rows are ordered by ``bucket``, then ``order_by``. Buckets are summed independently and only their
    totals are combined per key, so choose a bucket expression of bounded cardinality that splits keys evenly.
    ``df`` is evaluated twice and must be deterministic.
    """
    bucketed_df = df.withColumns(
        {"_band": F.struct(*keys, bucket.alias("_place")), "_weight": weight}
    )
    key_window = Window.partitionBy(*(F.col("_band")[key] for key in keys))
    frame = (Window.unboundedPreceding, Window.currentRow)
    totals_df = bucketed_df.groupBy("_band").agg(F.sum("_weight").alias("_weight"))
    offsets_df = totals_df.select(
        "_band",
        (
            F.sum("_weight").over(key_window.orderBy("_band").rowsBetween(*frame))
            - F.col("_weight")
        ).alias("_offset"),
        F.sum("_weight").over(key_window).alias("total_weight"),
    )
    bucket_cumsum = F.sum("_weight").over(
        Window.partitionBy("_band").orderBy(*order_by).rowsBetween(*frame)
    )
    weight_before = F.col("_offset") + bucket_cumsum - F.col("_weight")
    return bucketed_df.join(offsets_df, "_band").select(
        *df.columns, weight_before.alias("weight_before"), "total_weight"
    )
