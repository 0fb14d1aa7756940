"""Suggested corrections for the dataset's dirty records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import repairs
from corkboard.sources.dataset import Dataset
from corkboard.streaming.ingest import dead_letters


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dead-letter records that become valid after normalizing the partition key or unquoting the id."""
    return repairs.recover_dead_letters(
        dead_letters(Dataset(spark, data_dir).stream_records())
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories, posters and countries that split report groups by differing only in case or padding."""
    dataset = Dataset(spark, data_dir)
    return repairs.spelling_variants(dataset.pins(), dataset.geo())


def infer_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing country with the most common country among posts in the same grid cell."""
    return repairs.infer_countries(Dataset(spark, data_dir).geo())
