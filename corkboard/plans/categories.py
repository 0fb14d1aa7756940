"""Category queries by country, age group, media type and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import categories
from corkboard.records import PIN
from corkboard.sources.dataset import Dataset


def top_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular category in each country."""
    dataset = Dataset(spark, data_dir)
    return categories.top_category_by_country(dataset.pins(), dataset.geo())


def top_categories_by_age_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories per age group and year, from 2018 to 2022."""
    dataset = Dataset(spark, data_dir)
    return categories.top_categories_by_age_and_year(
        dataset.pins(), dataset.geo(), dataset.users()
    )


def distinct_post_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts and posters by country, age group and category, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return categories.distinct_post_cube(dataset.pins(), dataset.geo(), dataset.users())


def media_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts by media type and the downloaded share for each category."""
    return categories.media_mix(Dataset(spark, data_dir).raw(PIN))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly posts per category, with a rolling three-month total and a year-over-year comparison."""
    dataset = Dataset(spark, data_dir)
    return categories.monthly_trend(dataset.pins(), dataset.geo())


def sampled_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post counts per country and category from a 10% sample of posts."""
    dataset = Dataset(spark, data_dir)
    return categories.estimate_category_counts_by_country(dataset.pins(), dataset.geo())
