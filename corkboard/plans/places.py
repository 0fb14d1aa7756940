"""Geospatial queries over posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import places
from corkboard.sources.dataset import Dataset


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per one-degree grid cell, with each cell's top category."""
    dataset = Dataset(spark, data_dir)
    return places.grid_density(dataset.pins(), dataset.geo())


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots: connected components of adjacent, dense quarter-degree cells."""
    return places.find_hotspots(Dataset(spark, data_dir).geo())


def nearby_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of posts made within one kilometre and one hour of each other."""
    return places.find_nearby_posts(Dataset(spark, data_dir).geo())


def daily_post_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a country's post count far exceeds its daily average over the previous four weeks."""
    return places.detect_daily_spikes(Dataset(spark, data_dir).geo())
