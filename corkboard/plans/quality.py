"""Data quality checks for records, tables and the batch and streaming pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics import drift, lanes, quality
from corkboard.functions.times import utc_date
from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import (
    decode_lines,
    decode_stream,
    extract_line_post_ids,
    extract_stream_post_ids,
)
from corkboard.operators.joins import union_all
from corkboard.records import GEO, KINDS, PIN, USER
from corkboard.session import run_concurrently
from corkboard.sources.dataset import Dataset, raw_table_name
from corkboard.sources.scratch import scratch_path
from corkboard.sources.tables import write_snapshot


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, error markers, distinct values and unparseable values in every raw column."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        quality.profile_columns(dataset.raw(kind)).select(
            F.lit(raw_table_name(kind)).alias("table_name"), "*"
        )
        for kind in KINDS
    )


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rule violations of posts whose missing or invalid values would distort the reports."""
    dataset = Dataset(spark, data_dir)
    violations_df = quality.find_rule_violations(
        dataset.pins(), dataset.geo(), dataset.users()
    )
    return write_snapshot(violations_df, scratch_path(spark, "violations"))


def key_coverage_and_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with a missing record and measure the join fan-out that duplicate ids cause in the reports."""
    dataset = Dataset(spark, data_dir)
    return quality.key_coverage(dataset.pins(), dataset.geo(), dataset.users())


def conflicting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts delivered with conflicting values in each cleaned column."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        quality.conflicting_fields(clean(dataset.raw(kind), kind)).select(
            F.lit(kind.name).alias("kind"), "*"
        )
        for kind in KINDS
    )


def topic_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in the landed JSON, with their first and last landing times."""
    return lanes.profile_json_fields(Dataset(spark, data_dir).topic_lines())


def lane_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each post's cleaned records between the batch and streaming pipelines."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.topic_lines()
    records_df = dataset.stream_records()
    return lanes.reconcile_batch_and_stream(
        batch={kind: decode_lines(lines_df, kind) for kind in KINDS},
        stream={kind: decode_stream(records_df, kind) for kind in KINDS},
    )


def source_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows that are missing, delivered once or duplicated, per pipeline and record kind."""
    dataset = Dataset(spark, data_dir)
    deliveries = {
        "batch": extract_line_post_ids(dataset.topic_lines()),
        "stream": extract_stream_post_ids(dataset.stream_records()),
    }
    return lanes.audit_deliveries(dataset.sources(), deliveries)


def record_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative distribution of arrival lag per record kind, measured from each post's first record."""
    return lanes.arrival_lag(Dataset(spark, data_dir).stream_records())


def daily_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift of landed category, country, follower count and age against the archive."""
    dataset = Dataset(spark, data_dir)
    landed_date = utc_date(F.col("landed_at")).alias("landed_date")
    monitored_columns = {
        "category": (PIN, drift.variation_distance),
        "country": (GEO, drift.variation_distance),
        "follower_count": (PIN, drift.kolmogorov_distance),
        "age": (USER, drift.kolmogorov_distance),
    }

    def compute_drift(column: str) -> DataFrame:
        kind, distance_fn = monitored_columns[column]
        drift_df = distance_fn(
            decode_lines(dataset.topic_lines(), kind, keep=[landed_date]),
            clean(dataset.raw(kind), kind),
            column,
        )
        return drift_df.select(
            "landed_date",
            F.lit(column).alias("column_name"),
            "day_rows",
            "archive_rows",
            "distance",
        )

    return union_all(run_concurrently(spark, compute_drift, monitored_columns))
