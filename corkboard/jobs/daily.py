"""Daily batch job that builds the eight reports from the three landed topics or their cleaned tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics import reports
from corkboard.analytics.pairs import pin_geo_pairs, pin_user_pairs, summed_over_posts
from corkboard.functions.times import YearRange, timestamp_in_year_range
from corkboard.operators.cleaning import clean
from corkboard.operators.joins import union_all
from corkboard.records import GEO, KINDS, PIN, USER, RecordKind
from corkboard.session import run_concurrently
from corkboard.sources.releases import ReleaseStore
from corkboard.sources.scratch import materialize, materialize_with_metrics
from corkboard.sources.topics import read_topic

_REPORT_INPUT_COLUMNS = {
    PIN: ("ind", "category", "poster_name", "follower_count"),
    GEO: ("ind", "country", "timestamp"),
    USER: ("ind", "age", "date_joined"),
}

_log = logging.getLogger(__name__)


def build_standard_reports(
    pins: DataFrame,
    geo: DataFrame,
    users: DataFrame,
    post_years: YearRange = reports.POST_YEARS,
    join_years: YearRange = reports.JOIN_YEARS,
) -> dict[str, DataFrame]:
    """Build the eight reports from cleaned records, keyed by name. Six share two eagerly materialized joins."""
    shared_joins = [
        pin_geo_pairs(pins, geo, "category", "country", "post_year"),
        pin_user_pairs(
            pins, users, "category", "follower_count", "age_group", "join_year"
        ),
    ]
    pin_geo_df, pin_user_df = run_concurrently(
        pins.sparkSession, materialize, map(summed_over_posts, shared_joins)
    )
    poster_geo_df = pin_geo_pairs(pins, geo, "poster_name", "follower_count", "country")
    users_in_range_df = users.filter(timestamp_in_year_range("date_joined", join_years))
    return {
        "category_by_country": reports.category_by_country(pin_geo_df),
        "category_by_year": reports.category_by_year(pin_geo_df, post_years),
        "followers_by_poster": reports.followers_by_poster(poster_geo_df),
        "category_by_age_group": reports.category_by_age_group(pin_user_df),
        "median_followers_by_age_group": reports.median_followers_by_age_group(
            pin_user_df
        ),
        "users_joined_by_year": reports.users_joined_by_year(
            users_in_range_df, join_years
        ),
        "median_followers_by_join_year": reports.median_followers_by_join_year(
            pin_user_df, join_years
        ),
        "median_followers_by_joiner_age": reports.median_followers_by_joiner_age(
            pin_user_df, join_years
        ),
    }


def publish_reports(
    spark: SparkSession,
    output: str,
    *,
    topics_root: str | None = None,
    archive: Mapping[RecordKind, DataFrame] | None = None,
    label: str | None = None,
    **years: YearRange,
) -> None:
    """Publish the reports from the topics under ``topics_root``, the raw records in ``archive``, or their union.

    Records are parsed, cleaned and materialized once, so all reports see the same data even if files land mid-run.
    The reports are published atomically as the next release in the ``ReleaseStore`` at ``output``. A failed run
    leaves the previous release in place, and a run whose ``label`` is already published adds nothing.
    ``years`` is forwarded to ``build_standard_reports``.
    """

    def load_cleaned_records(kind: RecordKind) -> DataFrame:
        raw_dfs = [read_topic(spark, topics_root, kind)] if topics_root else []
        records_df = clean(
            union_all([*raw_dfs, archive[kind]] if archive else raw_dfs), kind
        ).select(*_REPORT_INPUT_COLUMNS[kind])
        records_df, metrics = materialize_with_metrics(
            records_df, all=F.count("*"), identified=F.count("ind")
        )
        _log.info(
            "read %d %s records, %d with a post id",
            metrics["all"],
            kind.name,
            metrics["identified"],
        )
        return records_df

    ReleaseStore(spark, output).publish(
        build_standard_reports(
            *run_concurrently(spark, load_cleaned_records, KINDS), **years
        ),
        label,
    )


def run_daily_reports(
    spark: SparkSession, topics_root: str, output: str, **options
) -> None:
    """Run ``publish_reports`` on the landed topics."""
    publish_reports(spark, output, topics_root=topics_root, **options)


def run_reports_from_tables(
    spark: SparkSession,
    tables: str,
    output: str,
    label: str | None = None,
    **years: YearRange,
) -> None:
    """Like ``publish_reports``, but read the cleaned tables written by the daily load or the streaming ingest.

    This scans a few narrow columns instead of parsing all landed JSON, so it scales better to a long history.
    """
    cleaned_dfs = (spark.read.parquet(f"{tables}/{kind.name}") for kind in KINDS)
    ReleaseStore(spark, output).publish(
        build_standard_reports(*cleaned_dfs, **years), label
    )


def read_daily_reports(
    spark: SparkSession, output: str, release: int | None = None
) -> dict[str, DataFrame]:
    """Read the reports of a release (default: the latest), keyed by name."""
    return ReleaseStore(spark, output).read(release)


def stack_reports(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into a long-format table for dashboards: ``report``, ``key_1``, ``key_2`` and ``value``."""

    def to_long_format(name: str) -> DataFrame:
        *key_columns, measure_column = reports_by_name[name].columns
        first_key, second_key = (*map(F.col, key_columns), F.lit(None))[:2]
        return reports_by_name[name].select(
            F.lit(name).alias("report"),
            first_key.cast("string").alias("key_1"),
            second_key.cast("string").alias("key_2"),
            F.col(measure_column).cast("double").alias("value"),
        )

    return union_all(map(to_long_format, reports_by_name))


def compare_reports(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff two releases in long format. Each row has both values and a ``change``: added, removed, same or changed."""
    # Wrap the value in a struct to distinguish a null value from a missing row.
    value_struct = F.struct("value")
    release_dfs = stack_reports(before).withColumn("old", value_struct), stack_reports(
        after
    ).withColumn("new", value_struct)
    grouped = union_all(release_dfs).groupBy("report", "key_1", "key_2")
    old, new = F.max("old"), F.max("new")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return grouped.agg(
        old["value"].alias("value_before"),
        new["value"].alias("value_after"),
        change.alias("change"),
    )
