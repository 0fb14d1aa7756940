"""Producer plans that sample, serialize and publish source rows to the batch and streaming pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics.lanes import reconcile_batch_and_stream
from corkboard.jobs import publish
from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import decode_stream
from corkboard.operators.joins import union_all
from corkboard.operators.sampling import sample_posts_with_replacement
from corkboard.records import KINDS
from corkboard.sources.dataset import Dataset
from corkboard.sources.scratch import scratch_path
from corkboard.sources.stream import read_records
from corkboard.sources.topics import read_topic, read_topic_lines


def _with_id_and_time(
    published_df: DataFrame, route_col: str, payload_col: str, *extra_cols: str
) -> DataFrame:
    """Return published records with the post id and raw timestamp string parsed from each JSON payload."""
    payload_schema = "index bigint, ind bigint, timestamp string, date_joined string"
    parsed_df = published_df.withColumn(
        "record", F.from_json(F.col(payload_col).cast("string"), payload_schema)
    )
    return parsed_df.select(
        route_col,
        F.coalesce("record.index", "record.ind").alias("ind"),
        payload_col,
        F.coalesce("record.timestamp", "record.date_joined").alias("time_text"),
        *extra_cols,
    )


def publish_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables to JSON Lines topic directories and read the lines back."""
    topics_root = scratch_path(spark, "topics")
    publish.publish_to_topics(Dataset(spark, data_dir).sources(), topics_root)
    topic_dfs = [
        read_topic_lines(spark, topics_root, kind).withColumn(
            "topic", F.lit(kind.topic)
        )
        for kind in KINDS
    ]
    return _with_id_and_time(union_all(topic_dfs), "topic", "line")


def publish_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source tables to a single stream as keyed JSON records and read them back."""
    stream_path = scratch_path(spark, "stream")
    publish.publish_to_stream(Dataset(spark, data_dir).sources(), stream_path)
    return _with_id_and_time(read_records(spark, stream_path), "partition_key", "data")


def aligned_random_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a seeded sample with replacement, sized to the pin count and aligned by post across all three sources."""
    sampled_df = sample_posts_with_replacement(Dataset(spark, data_dir).sources())
    return sampled_df.select(
        "draw_no", "ind", "pin.unique_id", "geo.country", "user.age"
    )


def publish_drawn_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sampled posts to the batch and streaming pipelines, read both back and reconcile them per post."""
    topics_root = scratch_path(spark, "topics")
    stream_path = scratch_path(spark, "stream")
    sampled_sources = publish.sample_source_rows(Dataset(spark, data_dir).sources())
    publish.publish_to_topics(sampled_sources, topics_root)
    publish.publish_to_stream(sampled_sources, stream_path)
    return reconcile_batch_and_stream(
        batch={
            kind: clean(read_topic(spark, topics_root, kind), kind) for kind in KINDS
        },
        stream={
            kind: decode_stream(read_records(spark, stream_path), kind)
            for kind in KINDS
        },
    )


def resend_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish source rows missing from the stream, continuing its sequence numbers and arrival times."""
    dataset = Dataset(spark, data_dir)
    stream_path = scratch_path(spark, "stream")
    publish.resend_missing(dataset.sources(), dataset.stream_records(), stream_path)
    resent_df = read_records(spark, stream_path)
    return _with_id_and_time(
        resent_df, "partition_key", "data", "sequence_number", "arrived_at"
    ).select(*resent_df.columns, "ind", "time_text")
