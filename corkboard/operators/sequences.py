"""Run detection (gaps and islands) and sessionization for keys too large to sort in a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.times import to_microseconds, time_bucket
from corkboard.sources.scratch import materialize


def compute_range_boundaries(
    df: DataFrame, value: Column, num_buckets: int
) -> list[float]:
    """Return ascending quantiles of ``value`` that split ``df`` into at most ``num_buckets`` similar-sized buckets."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    values_df = df.select(value.alias("number"))
    return (
        sorted(
            set(values_df.approxQuantile("number", probabilities, 0.1 / num_buckets))
        )
        if probabilities
        else []
    )


def with_range_bucket(
    df: DataFrame, value: Column, boundaries: list[float]
) -> DataFrame:
    """Add the bucket index ``stretch``: the number of ascending ``boundaries`` at or below ``value``."""
    if not boundaries:
        return df.withColumn("stretch", F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *boundaries, float("inf")],
        inputCol="_number",
        outputCol="stretch",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_number", value))
    return bucketed_df.select(*df.columns, F.col("stretch").cast("int"))


def compute_value_runs(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_col: str,
    time_col: str,
    boundaries: list[float],
) -> DataFrame:
    """Return one row per run of consecutive equal ``value_col`` within each key, ordered by ``order_col``.

    The output has the key, the 1-based ``run`` number, the value, ``opened`` (``time_col`` of the run's
    first row), ``closed`` (that of the next run's first row) and ``length``. ``order_col`` must be numeric
    and unique, and the key and value must not be null.

    ``boundaries`` split ``order_col`` into range buckets and do not affect the result. Runs are detected
    within each bucket, then merged across boundaries using one summary row per key and bucket.
    """
    renamed_df = df.select(key_col, order_col, value_col, time_col).toDF(
        "key", "order", "value", "stamp"
    )
    bucketed_df = with_range_bucket(renamed_df, F.col("order"), boundaries)
    local_runs_df = materialize(_runs_within_buckets(bucketed_df))

    joined_df = local_runs_df.join(
        _summarize_bucket_boundaries(local_runs_df), ["key", "stretch"]
    )
    runs_df = joined_df.filter((F.col("piece") > 1) | (F.col("carries_on") == 0))
    next_run_start = F.coalesce(_with_global_row_number("next_start"), "later_start")
    end_row = F.coalesce(next_run_start["row"], F.col("key_rows") + 1)
    return runs_df.select(
        F.col("key").alias(key_col),
        (F.col("runs_before") + F.col("piece") - F.col("carries_on")).alias("run"),
        F.col("value").alias(value_col),
        F.col("start.stamp").alias("opened"),
        next_run_start["stamp"].alias("closed"),
        (end_row - _with_global_row_number("start")["row"]).alias("length"),
    )


def _runs_within_buckets(df: DataFrame) -> DataFrame:
    """Find each bucket's runs, numbered by ``piece``. ``start`` holds the first row's row number and timestamp."""
    bucket_window = Window.partitionBy("key", "stretch").orderBy("order")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = df.withColumns(
        {
            "repeats": F.lag("value").over(bucket_window).eqNullSafe(F.col("value")),
            "start": F.struct(F.count("*").over(bucket_window).alias("row"), "stamp"),
            "rows": F.count("*").over(unbounded_window),
        }
    )
    starts_df = flagged_df.filter(~F.col("repeats"))
    runs_df = starts_df.withColumns(
        {
            "piece": F.count("*").over(bucket_window),
            "next_start": F.lead("start").over(bucket_window),
        }
    )
    return runs_df.drop("order", "stamp", "repeats")


def _with_global_row_number(start_col: str) -> Column:
    return F.col(start_col).withField(
        "row", F.col(start_col)["row"] + F.col("rows_before")
    )


def _summarize_bucket_boundaries(local_runs_df: DataFrame) -> DataFrame:
    """Summarize each key and bucket: whether it continues a run, its row and run offsets, and the next run start."""
    is_first = F.col("piece") == 1
    is_last = F.col("next_start").isNull()
    bucket_groups = local_runs_df.filter(is_first | is_last).groupBy(
        "key", "stretch", "rows"
    )
    summary_df = bucket_groups.agg(
        F.max("piece").alias("pieces"),
        F.max(F.when(is_first, F.struct("value", "start", "next_start"))).alias(
            "first"
        ),
        F.max(F.when(is_last, F.col("value"))).alias("last_value"),
    )
    key_window = Window.partitionBy("key")
    asc_window = key_window.orderBy("stretch")
    desc_window = key_window.orderBy(F.desc("stretch"))
    summary_df = summary_df.withColumns(
        {
            "carries_on": F.lag("last_value")
            .over(asc_window)
            .eqNullSafe(F.col("first.value"))
            .cast("int"),
            "rows_before": F.sum("rows").over(asc_window) - F.col("rows"),
            "key_rows": F.sum("rows").over(key_window),
        }
    )
    new_run_count = F.col("pieces") - F.col("carries_on")
    first_new_start = F.when(
        F.col("carries_on") == 0, _with_global_row_number("first.start")
    ).otherwise(_with_global_row_number("first.next_start"))
    later_buckets_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return summary_df.select(
        "key",
        "stretch",
        "carries_on",
        "rows_before",
        "key_rows",
        (F.sum(new_run_count).over(asc_window) - new_run_count).alias("runs_before"),
        F.last(first_new_start, ignorenulls=True)
        .over(later_buckets_window)
        .alias("later_start"),
    )


def sessionize(
    events_df: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions, starting a new one after inactivity longer than ``gap``.

    Returns the key, ``session_start``, ``session_end`` and the ``events`` count. Events in the same time
    bucket of length ``gap`` always share a session, so they are pre-aggregated. Each window partition
    then has at most one row per time bucket, regardless of how many events the key has.
    """
    buckets_df = events_df.groupBy(key_col, time_bucket(F.col(time_col), gap)).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
    )
    key_window = Window.partitionBy(key_col).orderBy("first")
    idle_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(key_window))
    numbered_df = buckets_df.withColumn(
        "session", F.count_if(idle_micros > to_microseconds(gap)).over(key_window)
    )
    sessions_df = numbered_df.groupBy(key_col, "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
    )
    return sessions_df.drop("session")
