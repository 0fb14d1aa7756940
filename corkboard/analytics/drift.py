"""Distribution drift between each day's landed data and the archive baseline.

Both metrics take ``landed``, with a ``landed_date`` and the compared column, and ``archive``, with that column.
They return ``landed_date``, ``day_rows``, ``archive_rows`` and a ``distance`` from 0 to 1 for each day on which
both sides have rows. Proportions are compared using integer arithmetic, so identical distributions give exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.joins import union_all
from corkboard.operators.quantiles import value_bucket
from corkboard.operators.ranking import with_running_total
from corkboard.sources.scratch import materialize_with_metrics


def _histograms(
    landed: DataFrame, archive: DataFrame, value: Column
) -> tuple[DataFrame, DataFrame, int]:
    """Return daily value counts, archive counts for every value in either input, and the archive row count."""
    combined = union_all(
        [
            landed.select("landed_date", value.alias("value")),
            archive.select(value.alias("value")),
        ]
    )
    archive_count = F.sum(F.when(F.isnull("landed_date"), F.col("count")).otherwise(0))
    counts, metrics = materialize_with_metrics(
        combined.groupBy("landed_date", "value").count(), size=archive_count
    )
    archive_hist = counts.groupBy("value").agg(archive_count.alias("archived"))
    return counts.dropna(subset="landed_date"), archive_hist, metrics["size"] or 0


def _scaled_share_difference(
    day_count: Column, archive_count: Column, archive_rows: int
) -> Column:
    """Return the difference between the daily and archive proportions, multiplied by both row counts."""
    return day_count.cast("decimal(18)") * archive_rows - archive_count.cast(
        "decimal(18)"
    ) * F.col("day_rows")


def _aggregate_daily_distance(
    joined: DataFrame, scaled_distance: Column, archive_rows: int
) -> DataFrame:
    distance = F.try_divide(
        scaled_distance.cast("double"), F.col("day_rows") * float(archive_rows)
    )
    by_day = joined.groupBy(
        "landed_date",
        "day_rows",
        F.lit(archive_rows).cast("bigint").alias("archive_rows"),
    )
    return by_day.agg(distance.alias("distance")).filter(F.col("archive_rows") > 0)


def variation_distance(landed: DataFrame, archive: DataFrame, column: str) -> DataFrame:
    """Compute the total variation distance between each day and the archive, treating null as its own value."""
    daily_hist, archive_hist, archive_rows = _histograms(
        landed, archive, F.struct(column)
    )
    daily_totals = daily_hist.groupBy("landed_date").agg(
        F.sum("count").alias("day_rows")
    )
    # Safe to broadcast: there is only one row per calendar day.
    joined = daily_hist.join(archive_hist, "value").join(
        F.broadcast(daily_totals), "landed_date"
    )
    scaled_diff = _scaled_share_difference(
        F.col("count"), F.col("archived"), archive_rows
    )
    return _aggregate_daily_distance(
        joined, F.sum(F.greatest(scaled_diff, F.lit(0))), archive_rows
    )


def kolmogorov_distance(
    landed: DataFrame, archive: DataFrame, column: str
) -> DataFrame:
    """Compute the daily Kolmogorov-Smirnov statistic of an integer column against the archive, ignoring nulls.

    The largest CDF difference occurs at or just below one of the day's values, so the archive's values
    don't need to be replicated for each day.
    """
    landed = landed.dropna(subset=column)
    archive = archive.dropna(subset=column)
    daily_hist, archive_hist, archive_rows = _histograms(landed, archive, F.col(column))
    bucket = value_bucket(F.col("value"))
    daily_cdf = with_running_total(
        daily_hist, ["landed_date"], bucket, ["value"], F.col("count")
    )
    archive_cdf = with_running_total(
        archive_hist, [], bucket, ["value"], F.col("archived")
    )
    daily_cdf = daily_cdf.withColumnsRenamed(
        {"weight_before": "below", "total_weight": "day_rows"}
    )
    below = F.col("below"), F.col("weight_before")
    at_or_below = below[0] + F.col("count"), below[1] + F.col("archived")
    cdf_diffs = (
        F.abs(_scaled_share_difference(*counts, archive_rows))
        for counts in (below, at_or_below)
    )
    return _aggregate_daily_distance(
        daily_cdf.join(archive_cdf, "value"),
        F.max(F.greatest(*cdf_diffs)),
        archive_rows,
    )
