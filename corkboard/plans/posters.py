"""Poster analytics: follower counts, posting activity and the repost graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import audience, people, posters, reposts
from corkboard.records import USER
from corkboard.sources.dataset import Dataset
from corkboard.sources.scratch import scratch_path
from corkboard.sources.tables import write_snapshot


def top_poster_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most followed poster in each country, ranking countries by that poster's follower count."""
    dataset = Dataset(spark, data_dir)
    return posters.top_poster_by_country(dataset.pins(), dataset.geo())


def poster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poster's post count, follower count, main category, country count and active period."""
    dataset = Dataset(spark, data_dir)
    return posters.poster_profiles(dataset.pins(), dataset.geo())


def poster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each poster's posts, starting a new session after a gap of more than 30 minutes."""
    dataset = Dataset(spark, data_dir)
    return posters.poster_sessions(dataset.pins(), dataset.geo())


def poster_follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each poster's follower count."""
    history_df = posters.follower_history(Dataset(spark, data_dir).stream_records())
    return write_snapshot(history_df, scratch_path(spark, "follower-history"))


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention as the share of each sign-up year's cohort that posts in each year since sign-up."""
    dataset = Dataset(spark, data_dir)
    return posters.cohort_activity(dataset.geo(), dataset.users())


def approx_distinct_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posters per country and year, and across all years, from persisted sketches."""
    dataset = Dataset(spark, data_dir)
    sketches_df = write_snapshot(
        audience.poster_sketches(dataset.pins(), dataset.geo()),
        scratch_path(spark, "sketches"),
    )
    return audience.estimate_distinct_posters(sketches_df)


def reposted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images that appear in multiple posts, with their first poster and their post and poster counts."""
    dataset = Dataset(spark, data_dir)
    return reposts.reposted_images(dataset.pins(), dataset.geo())


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of posters linked by shared images."""
    return reposts.find_repost_components(Dataset(spark, data_dir).pins())


def poster_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posters by how often their images are reposted, and by whom."""
    dataset = Dataset(spark, data_dir)
    return reposts.poster_influence(dataset.pins(), dataset.geo())


def resolve_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post to a person by matching on names, sign-up times and accounts, tolerating dirty values."""
    dataset = Dataset(spark, data_dir)
    return people.resolve_people(dataset.raw(USER), dataset.pins())
