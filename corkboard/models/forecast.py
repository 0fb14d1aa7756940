"""Forecast a year of monthly posts per category with a multiplicative level, growth and seasonality model."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.sources.scratch import materialize

# Exponential decay factor: the weight of each historical year relative to the year after it.
DECAY = 0.5

# With this many recent posts, a category's own seasonality has the same weight as the global seasonality.
_SEASON_PRIOR_POSTS = 300

# Shrinks growth towards zero with the weight of this many posts, so a sparse history can't give extreme rates.
_GROWTH_PRIOR_POSTS = 20

_MONTHS = range(1, 13)


def _estimate_yearly_growth(posts_by_lag: Mapping[int, int]) -> float:
    """Estimate the yearly growth factor with a log-linear fit, weighted towards high-volume and recent years."""
    weights = {lag: posts * DECAY**lag for lag, posts in posts_by_lag.items()}
    mean_lag = sum(lag * weight for lag, weight in weights.items()) / (
        sum(weights.values()) or 1
    )
    cross_products = sum(
        weight * (mean_lag - lag) * math.log(posts_by_lag[lag])
        for lag, weight in weights.items()
    )
    sum_of_squares = sum(
        weight * (mean_lag - lag) ** 2 for lag, weight in weights.items()
    )
    return math.exp(cross_products / (sum_of_squares + _GROWTH_PRIOR_POSTS))


def forecast_posts(monthly_posts: DataFrame, year: int) -> DataFrame:
    """Return actual and forecast posts for each month of ``year`` and each category with earlier posts.

    ``monthly_posts`` has ``category``, ``month_start`` and ``posts``. The forecast is fitted on all earlier
    years, and only those, and projects one year of growth from the latest of them that has posts. Growth is
    shared by all categories, and a small category's seasonality is shrunk towards the global seasonality.
    """
    with_date_parts = materialize(
        monthly_posts.withColumns(
            {"year": F.year("month_start"), "month": F.month("month_start")}
        )
    )
    in_history = F.col("year") < year

    # Collects only one row per (year, month) that has posts.
    history = (
        with_date_parts.filter(in_history)
        .groupBy("year", "month")
        .sum("posts")
        .collect()
    )
    latest_year = max((row.year for row in history), default=year)
    posts_by_lag = Counter()
    weighted_posts_by_month = Counter()
    for past_year, month, posts in history:
        posts_by_lag[latest_year - past_year] += posts
        weighted_posts_by_month[month] += posts * DECAY ** (latest_year - past_year)
    growth = _estimate_yearly_growth(posts_by_lag)
    # In a decline, older years have more posts and must decay faster so they don't outweigh recent ones.
    decay = DECAY * min(growth, 1)

    def sum_decayed_posts(condition: Column) -> Column:
        return F.sum(
            F.when(
                condition, F.col("posts") * F.pow(decay, latest_year - F.col("year"))
            ).otherwise(0)
        )

    level = (
        sum_decayed_posts(in_history)
        * growth
        / (sum((decay / growth) ** lag for lag in posts_by_lag) or 1)
    )

    def forecast_month(month: int) -> Column:
        in_month = F.col("month") == month
        prior_posts = (
            _SEASON_PRIOR_POSTS
            * (weighted_posts_by_month[month] + 1)
            / (weighted_posts_by_month.total() + len(_MONTHS))
        )
        seasonality = (sum_decayed_posts(in_history & in_month) + prior_posts) / (
            sum_decayed_posts(in_history) + _SEASON_PRIOR_POSTS
        )
        return F.struct(
            F.make_date(F.lit(year), F.lit(month), F.lit(1)).alias("month_start"),
            F.sum(
                F.when((F.col("year") == year) & in_month, F.col("posts")).otherwise(0)
            ).alias("actual_posts"),
            (level * seasonality).alias("forecast_posts"),
        )

    category_forecasts = with_date_parts.groupBy("category").agg(
        F.min("year").alias("first_year"),
        F.array(*map(forecast_month, _MONTHS)).alias("months"),
    )
    return category_forecasts.filter(F.col("first_year") < year).select(
        "category", F.inline("months")
    )
