"""The standard reports.

All but one take the result of ``pin_geo_pairs`` or ``pin_user_pairs``, which must have the columns that the
report groups by, filters on or aggregates. Extra columns don't affect the result, so several reports can share
one join::

    pairs = pin_geo_pairs(pins, geo, "category", "country", "post_year")
    by_country, by_year = category_by_country(pairs), category_by_year(pairs)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import YearRange, in_year_range, utc_year
from corkboard.operators.quantiles import approximate_median, exact_quantiles

# Default inclusive year ranges for post dates and sign-up dates.
POST_YEARS = (2018, 2022)
JOIN_YEARS = (2015, 2020)

_MEDIAN = "median_follower_count"


def _count_categories(pairs: DataFrame, *keys: str) -> DataFrame:
    return pairs.groupBy(*keys).agg(F.sum("pairs").alias("category_count"))


def _median_followers(pairs: DataFrame, key: str) -> DataFrame:
    return exact_quantiles(
        pairs, [key], "follower_count", "pairs", {_MEDIAN: 0.5}
    ).select(key, _MEDIAN)


def _sort_small_report(report: DataFrame, key: str) -> DataFrame:
    """Sort a report with one row per year or age group in one partition, avoiding a distributed sort's two jobs."""
    return report.coalesce(1).orderBy(key)


def category_by_country(pairs: DataFrame) -> DataFrame:
    """Count posts per ``country`` and ``category``. Pins without a geo record count under a null country."""
    return _count_categories(pairs, "country", "category").orderBy(
        F.desc("country"), F.desc("category_count")
    )


def category_by_year(pairs: DataFrame, years: YearRange = POST_YEARS) -> DataFrame:
    """Count posts per ``post_year`` and ``category``."""
    counts = _count_categories(
        pairs.filter(in_year_range("post_year", years)), "post_year", "category"
    )
    return counts.orderBy(F.desc("post_year"), F.desc("category_count"))


def category_by_age_group(pairs: DataFrame) -> DataFrame:
    """Count posts per ``category`` and ``age_group``. Pins without a user count under ``50+``."""
    return _count_categories(pairs, "category", "age_group").orderBy(
        F.desc("age_group"), F.desc("category_count")
    )


def followers_by_poster(
    pairs: DataFrame, missing_count: int | None = None
) -> DataFrame:
    """Sum the ``follower_count`` of posts per ``country`` and ``poster_name``.

    Unparseable (null) counts are replaced with ``missing_count``. By default they are skipped, so a sum can be null.
    """
    followers = F.coalesce("follower_count", F.lit(missing_count)) * F.col("pairs")
    totals = pairs.groupBy("country", "poster_name").agg(
        F.sum(followers).alias("follower_count")
    )
    return totals.orderBy(F.desc("follower_count"))


def users_joined_by_year(users: DataFrame, years: YearRange = JOIN_YEARS) -> DataFrame:
    """Count cleaned user records (not distinct users) per sign-up year, which is returned as ``date_joined``."""
    signups = users.select(utc_year(F.col("date_joined")).alias("date_joined")).filter(
        in_year_range("date_joined", years)
    )
    return _sort_small_report(
        signups.groupBy("date_joined").agg(F.count("*").alias("number_users_joined")),
        "date_joined",
    )


def median_followers_by_age_group(pairs: DataFrame) -> DataFrame:
    """Compute the exact median ``follower_count`` of posts per ``age_group``."""
    return _sort_small_report(_median_followers(pairs, "age_group"), "age_group")


def median_followers_by_join_year(
    pairs: DataFrame, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Compute the exact median ``follower_count`` of posts per ``join_year``, which is returned as ``date_joined``."""
    medians = _median_followers(
        pairs.filter(in_year_range("join_year", years)), "join_year"
    )
    return medians.withColumnRenamed("join_year", "date_joined")


def median_followers_by_joiner_age(
    pairs: DataFrame, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Compute the exact median ``follower_count`` per ``age_group`` for users with a ``join_year`` in ``years``."""
    return _median_followers(
        pairs.filter(in_year_range("join_year", years)), "age_group"
    )


def follower_quartiles(pairs: DataFrame, years: YearRange = JOIN_YEARS) -> DataFrame:
    """Compute the exact quartiles of ``follower_count`` per ``age_group`` and ``join_year``."""
    filtered_pairs = pairs.filter(in_year_range("join_year", years))
    quartiles = {"lower_quartile": 0.25, _MEDIAN: 0.5, "upper_quartile": 0.75}
    return exact_quantiles(
        filtered_pairs, ["age_group", "join_year"], "follower_count", "pairs", quartiles
    )


def approximate_median_reports(
    pairs: DataFrame, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Approximate the three median reports using bounded-size sketches, with a rank error within 0.5%."""
    joined_in_range = in_year_range("join_year", years)
    group_keys = {
        "median_followers_by_age_group": F.col("age_group"),
        "median_followers_by_join_year": F.when(
            joined_in_range, F.col("join_year").cast("string")
        ),
        "median_followers_by_joiner_age": F.when(joined_in_range, F.col("age_group")),
    }
    unpivoted = pairs.withColumns(group_keys).unpivot(
        ["follower_count", "pairs"], list(group_keys), "report", "group_key"
    )
    keys = ["report", "group_key"]
    medians = approximate_median(
        unpivoted.dropna(subset="group_key"), keys, "follower_count", "pairs"
    )
    return medians.withColumnRenamed("median", _MEDIAN)
