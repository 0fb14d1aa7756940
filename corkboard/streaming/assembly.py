"""Stream-stream joins that combine a post's pin, geo and user records."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.posts import identified
from corkboard.functions.times import to_interval_string, time_bucket
from corkboard.operators.decoding import decode_stream
from corkboard.operators.joins import ROWS_PER_TASK, HotKeys, skew_sample_fraction
from corkboard.records import GEO, KINDS, PIN, STREAM_RECORD_SCHEMA, USER, RecordKind
from corkboard.sources.stream import WATERMARK_DELAY, require_non_null
from corkboard.sources.tables import SnapshotTable
from corkboard.streaming.lateness import start_with_late_row_metrics
from corkboard.streaming.sinks import append_stream

# Maximum difference in arrival time for a post's records to be joined.
MAX_WAIT = timedelta(minutes=10)

_OUTPUT_COLUMNS = {
    PIN: ("category", "follower_count"),
    GEO: ("country", "timestamp"),
    USER: ("user_name", "age"),
}
_WAITS_PER_TIME_BUCKET = 6

# Minimum salt buckets per post, since any post can become a hot key. The state layout depends on this value.
MIN_PARTS = 4


def _load_or_detect_hot_posts(
    traffic: DataFrame, checkpoint: str, pins_per_task: int
) -> HotKeys:
    """Detect hot posts once and persist them with the checkpoint, since the join state layout depends on them."""
    fraction = skew_sample_fraction(pins_per_task)
    sample = identified(decode_stream(traffic.sample(fraction, seed=0), PIN))
    pin_counts = sample.groupBy("ind").agg((F.count("*") / fraction).alias("count"))
    hot_posts_table = SnapshotTable(traffic.sparkSession, f"{checkpoint}/busy_posts")
    hot_posts_table.replace(
        pin_counts.filter(F.col("count") > pins_per_task), label="first-start"
    )
    return replace(
        HotKeys.from_sizes(hot_posts_table.read(pin_counts.schema), pins_per_task),
        least_parts=MIN_PARTS,
    )


def assemble_posts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    traffic: DataFrame | None = None,
    pins_per_task: int = ROWS_PER_TASK,
    wait: timedelta = MAX_WAIT,
    disorder: timedelta = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Join each pin to its post's geo and user records that arrived within ``wait`` of it, and append the result.

    Uses two watermarked stream-stream joins, so Spark evicts a record from state once it can no longer match.
    To mitigate skew from frequently resent posts, pins are also keyed by time bucket and salted into
    ``MIN_PARTS`` buckets, or more if the post has over ``pins_per_task`` pins in ``traffic``, a table of
    representative records. Geo and user records are replicated to every join key that could hold a matching
    pin. Records more than ``disorder`` late are dropped and counted in ``lateness.late_rows``.
    """
    if traffic is None:
        traffic = records.sparkSession.createDataFrame([], STREAM_RECORD_SCHEMA)
    hot_keys = _load_or_detect_hot_posts(traffic, checkpoint, pins_per_task)
    posts = _join_records(
        require_non_null(records, "arrived_at"), hot_keys, wait, disorder
    )
    start_query = partial(
        append_stream, posts, table, f"{checkpoint}/progress", every=every
    )
    return start_with_late_row_metrics(records.sparkSession, checkpoint, start_query)


def _join_records(
    records: DataFrame, hot_keys: HotKeys, wait: timedelta, disorder: timedelta
) -> DataFrame:
    bucket_width = _WAITS_PER_TIME_BUCKET * wait
    join_keys = {"ind": "for_ind", "slot": "for_slot", "_part": "for_part"}

    def decode_with_watermark(kind: RecordKind) -> DataFrame:
        metadata_cols = [
            F.col("sequence_number").alias(f"{kind.name}_sequence"),
            F.col("arrived_at").alias(f"{kind.name}_at"),
        ]
        decoded_df = identified(decode_stream(records, kind, metadata_cols))
        projected_df = decoded_df.select(
            "ind", f"{kind.name}_sequence", f"{kind.name}_at", *_OUTPUT_COLUMNS[kind]
        )
        return projected_df.withWatermark(
            f"{kind.name}_at", to_interval_string(disorder)
        )

    pin_at = F.col("pin_at")
    posts = hot_keys.deal(decode_with_watermark(PIN)).withColumn(
        "slot", time_bucket(pin_at, bucket_width)
    )
    for kind in (GEO, USER):
        arrived_at = F.col(f"{kind.name}_at")
        buckets = F.sequence(
            time_bucket(arrived_at - wait, bucket_width),
            time_bucket(arrived_at + wait, bucket_width),
        )
        right_df = (
            hot_keys.copy(decode_with_watermark(kind))
            .withColumn("slot", F.explode(buckets))
            .withColumnsRenamed(join_keys)
        )
        key_conditions = [
            F.col(left_key) == F.col(right_key)
            for left_key, right_key in join_keys.items()
        ]
        posts = posts.join(
            right_df,
            [*key_conditions, arrived_at.between(pin_at - wait, pin_at + wait)],
        )
        posts = posts.drop(f"{kind.name}_at", *join_keys.values())
    sequence_cols = [f"{kind.name}_sequence" for kind in KINDS]
    return posts.select(
        *sequence_cols,
        "ind",
        *(name for names in _OUTPUT_COLUMNS.values() for name in names),
    )
