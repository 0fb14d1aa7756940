"""Queries that train a model on the dataset and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics.categories import monthly_posts
from corkboard.analytics.posts import best_pins, build_wide_posts
from corkboard.models import (
    categories,
    followers,
    forecast,
    recommendations,
    regions,
    themes,
)
from corkboard.models.holdout import is_held_out
from corkboard.sources.dataset import Dataset


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's category from its text and tags, with a 20% holdout set."""
    return categories.predict_category(
        best_pins(Dataset(spark, data_dir).pins()), is_held_out()
    )


def estimate_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each post's follower count from post and user features, with a 20% holdout set."""
    dataset = Dataset(spark, data_dir)
    return followers.estimate_followers(
        build_wide_posts(dataset.pins(), dataset.geo(), dataset.users()), is_held_out()
    )


def recommend_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tags per poster, excluding the 20% holdout set from training."""
    return recommendations.recommend_tags(
        Dataset(spark, data_dir).pins().filter(~is_held_out())
    )


def forecast_category_posts(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast monthly post counts per category for ``year`` from earlier years, alongside the actuals."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_posts(monthly_posts(dataset.pins(), dataset.geo()), year)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster post locations into twenty regions by their coordinates."""
    return regions.cluster_locations(Dataset(spark, data_dir).geo())


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each post's topic distribution from titles and descriptions, with each topic's top terms."""
    return themes.infer_description_topics(best_pins(Dataset(spark, data_dir).pins()))
