"""Plans for tag frequency and co-occurrence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import related, tags
from corkboard.sources.dataset import Dataset


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category."""
    return tags.top_tags_by_category(Dataset(spark, data_dir).pins())


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags (heavy hitters) without maintaining a count for every tag."""
    return tags.frequent_tags(Dataset(spark, data_dir).pins())


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur in at least three posts, with their lift."""
    return tags.tag_pairs(Dataset(spark, data_dir).pins())


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring tags into communities that are finer-grained than categories."""
    return tags.detect_tag_communities(Dataset(spark, data_dir).pins())


def related_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar posts for each post, ranked by tag similarity."""
    return related.related_posts(Dataset(spark, data_dir).pins())
