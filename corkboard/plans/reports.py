"""The eight standard reports, their variants and the underlying joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics import reports
from corkboard.analytics.pairs import pin_geo_pairs, pin_user_pairs, summed_over_posts
from corkboard.functions.followers import true_follower_count
from corkboard.records import PIN
from corkboard.sources.dataset import Dataset


def _load_pin_geo_pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return pin_geo_pairs(dataset.pins(), dataset.geo(), *columns)


def _load_pin_user_pairs(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return pin_user_pairs(dataset.pins(), dataset.users(), *columns)


def category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category and country."""
    return reports.category_by_country(
        _load_pin_geo_pairs(spark, data_dir, "category", "country")
    )


def category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category and year from 2018 to 2022."""
    return reports.category_by_year(
        _load_pin_geo_pairs(spark, data_dir, "category", "post_year")
    )


def followers_by_poster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the follower counts of posts per country and poster."""
    return reports.followers_by_poster(
        _load_pin_geo_pairs(spark, data_dir, "poster_name", "follower_count", "country")
    )


def followers_by_poster_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum follower counts per country and poster, filling null counts with 0."""
    pairs_df = _load_pin_geo_pairs(
        spark, data_dir, "poster_name", "follower_count", "country"
    )
    return reports.followers_by_poster(pairs_df, missing_count=0)


def category_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category and age group."""
    return reports.category_by_age_group(
        _load_pin_user_pairs(spark, data_dir, "category", "age_group")
    )


def median_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median follower count of posts per age group."""
    return reports.median_followers_by_age_group(
        _load_pin_user_pairs(spark, data_dir, "follower_count", "age_group")
    )


def median_true_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age group medians from correctly scaled follower counts, to show the effect of parsing 1.5k as 1."""
    dataset = Dataset(spark, data_dir)
    pins_df = dataset.raw(PIN).select(
        PIN.id_field, true_follower_count(F.col("follower_count"))
    )
    pairs_df = pin_user_pairs(
        pins_df.toDF("ind", "follower_count"),
        dataset.users(),
        "follower_count",
        "age_group",
    )
    return reports.median_followers_by_age_group(pairs_df)


def users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user records per sign-up year from 2015 to 2020."""
    return reports.users_joined_by_year(Dataset(spark, data_dir).users())


def median_followers_by_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median follower count of posts per user sign-up year from 2015 to 2020."""
    return reports.median_followers_by_join_year(
        _load_pin_user_pairs(spark, data_dir, "follower_count", "join_year")
    )


def median_followers_by_joiner_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median follower count per age group for users who signed up from 2015 to 2020."""
    pairs_df = _load_pin_user_pairs(
        spark, data_dir, "follower_count", "age_group", "join_year"
    )
    return reports.median_followers_by_joiner_age(pairs_df)


def median_followers_by_age_and_join_year(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the exact median and quartiles of follower counts per age group and sign-up year."""
    return reports.follower_quartiles(
        _load_pin_user_pairs(
            spark, data_dir, "follower_count", "age_group", "join_year"
        )
    )


def approx_median_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the three median reports in a single pass using bounded-size sketches."""
    pairs_df = _load_pin_user_pairs(
        spark, data_dir, "follower_count", "age_group", "join_year"
    )
    return reports.approximate_median_reports(summed_over_posts(pairs_df))


def join_pin_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pin-geo join rows per post, category and country, to show where fan-out inflates the counts."""
    return _load_pin_geo_pairs(spark, data_dir, "category", "country")


def join_pin_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pin-user join rows per post, category and age group, to show where fan-out inflates the counts."""
    return _load_pin_user_pairs(spark, data_dir, "category", "age_group")
