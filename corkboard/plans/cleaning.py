"""Queries for cleaned records and the post tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics import posts
from corkboard.analytics.reports import POST_YEARS
from corkboard.functions.followers import literal_follower_count, true_follower_count
from corkboard.records import PIN
from corkboard.sources.dataset import Dataset
from corkboard.sources.plain_tables import read_years, write_by_year
from corkboard.sources.scratch import scratch_path
from corkboard.sources.tables import write_snapshot


def clean_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pin records with error placeholders nulled, follower counts parsed and save paths extracted."""
    return Dataset(spark, data_dir).pins()


def clean_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geo records with a parsed timestamp and a coordinates array."""
    return Dataset(spark, data_dir).geo()


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user records with a concatenated full name and a parsed sign-up timestamp."""
    return Dataset(spark, data_dir).users()


def follower_count_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pin's correctly scaled follower count alongside the value from the standard cleaning."""
    follower_text = F.col("follower_count")
    raw_pins_df = Dataset(spark, data_dir).raw(PIN)
    return raw_pins_df.select(
        F.col(PIN.id_field).alias("ind"),
        follower_text.alias("follower_text"),
        literal_follower_count(follower_text).alias("literal_count"),
        true_follower_count(follower_text).alias("true_count"),
    )


def dedupe_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned pins to one per post, with counts of the copies and distinct versions received."""
    return posts.dedupe_pins(Dataset(spark, data_dir).pins())


def post_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized analytics table: one row per post with its pin, geo and user columns."""
    dataset = Dataset(spark, data_dir)
    return write_snapshot(
        posts.build_wide_posts(dataset.pins(), dataset.geo(), dataset.users()),
        scratch_path(spark, "posts"),
    )


def read_table_by_path(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Write the cleaned geo table partitioned by year, then read the reporting years back by path alone."""
    path = scratch_path(spark, "geo")
    write_by_year(Dataset(spark, data_dir).geo(), "timestamp", path, table_format)
    return read_years(spark, path, POST_YEARS, table_format)
