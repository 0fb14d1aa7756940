"""Streaming aggregations over time windows.

All run in update mode: a window is written as soon as its first record arrives and updated as more
follow, so the final window needs no flush. Watermarks control when Spark evicts a window's state; records
that arrive after that are dropped and counted in ``lateness.late_rows``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.posts import identified
from corkboard.analytics.tags import explode_tags
from corkboard.functions.times import to_interval_string, to_microseconds
from corkboard.operators.decoding import decode_stream
from corkboard.operators.joins import union_all
from corkboard.operators.ranking import top_n_per_key
from corkboard.records import GEO, PIN
from corkboard.sources.stream import WATERMARK_DELAY, require_non_null
from corkboard.sources.tables import SnapshotTable, UpsertTable
from corkboard.streaming.lateness import start_with_late_row_metrics
from corkboard.streaming.repeats import deduplicate, deduplicate_salted
from corkboard.streaming.sinks import append_stream, for_each_batch

# Maximum difference between a geo record's event time and arrival time for it to count as on time.
ON_TIME_TOLERANCE = timedelta(hours=1)


def _with_window_start(counts: DataFrame, output_col: str) -> DataFrame:
    return counts.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", output_col
    )


def _arrival_epoch() -> Column:
    """Return the arrival time as epoch microseconds, which carry no watermark metadata."""
    return F.unix_micros("arrived_at").alias("arrival")


def _start_windowed_query(
    counts: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    start_query = partial(
        for_each_batch,
        counts,
        checkpoint,
        write_batch,
        output_mode="update",
        every=every,
    )
    return start_with_late_row_metrics(counts.sparkSession, checkpoint, start_query)


def route_traffic_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of ``monitor_routes``. Counts only increase, so ``records`` serves as the row version."""
    return UpsertTable(
        spark, path, keys=["hour_start", "partition_key"], version="records"
    )


def monitor_routes(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain record and byte counts per partition key and arrival hour, including unknown keys.

    The state is no larger than the output table, so no watermark is needed and late records are always counted.
    """
    payload_size = F.coalesce(F.length("data"), F.lit(0)).cast("bigint")
    traffic = (
        require_non_null(records, "arrived_at")
        .groupBy(F.window("arrived_at", "1 hour"), "partition_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(payload_size).alias("total_bytes"),
            F.max(payload_size).alias("max_bytes"),
        )
    )
    hourly_traffic = _with_window_start(traffic, "hour_start")
    upsert = route_traffic_table(records.sparkSession, table).upsert
    return for_each_batch(
        hourly_traffic, checkpoint, upsert, output_mode="update", every=every
    )


def _is_on_time(tolerance: timedelta) -> Column:
    delay = F.unix_micros("arrived_at") - F.unix_micros("timestamp")
    return F.coalesce(F.abs(delay) <= to_microseconds(tolerance), F.lit(False))


def _decode_geo_with_arrival(records: DataFrame) -> DataFrame:
    return decode_stream(
        require_non_null(records, "arrived_at"),
        GEO,
        keep=["sequence_number", "arrived_at"],
    )


def set_aside_late_geo(
    records: DataFrame,
    table: str,
    checkpoint: str,
    tolerance: timedelta = ON_TIME_TOLERANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Append the geo records that ``count_hourly_posts`` excludes: too late, too early or missing a timestamp."""
    return append_stream(
        _decode_geo_with_arrival(records).filter(~_is_on_time(tolerance)),
        table,
        checkpoint,
        every=every,
    )


def hourly_posts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table of ``count_hourly_posts``."""
    return UpsertTable(spark, path, keys=["hour_start", "country"], version="records")


def count_hourly_posts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    tolerance: timedelta = ON_TIME_TOLERANCE,
    disorder: timedelta = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of on-time geo records and their distinct posts per country and event-time hour.

    Each record is checked against its own arrival time before the watermark is applied. The counts are therefore
    independent of batch boundaries, and a far-future timestamp can't make Spark drop subsequent records.
    """
    on_time_df = (
        _decode_geo_with_arrival(records)
        .filter(_is_on_time(tolerance))
        .withWatermark("timestamp", to_interval_string(2 * tolerance + disorder))
        .select(
            F.window("timestamp", "1 hour"),
            "country",
            "ind",
            "sequence_number",
            _arrival_epoch(),
        )
    )
    # Streaming doesn't support distinct counts, so union one row per post (with its id) with all records (without).
    distinct_posts = deduplicate(identified(on_time_df), ["window", "country", "ind"])
    combined_df = union_all([distinct_posts, on_time_df.drop("ind")])
    counts = combined_df.groupBy("window", "country").agg(
        F.count_if(F.col("ind").isNull()).alias("records"),
        F.count("ind").alias("posts"),
    )
    upsert = hourly_posts_table(records.sparkSession, table).upsert
    return _start_windowed_query(
        _with_window_start(counts, "hour_start"), upsert, checkpoint, every
    )


def rank_trending_tags(
    records: DataFrame,
    table: str,
    checkpoint: str,
    count: int = 10,
    length: timedelta = timedelta(hours=24),
    step: timedelta = timedelta(hours=6),
    disorder: timedelta = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a snapshot table of the top tags by distinct post count in each sliding arrival-time window.

    Counts only increase, so a window's new top tags must come from its stored top tags or the updated ones.
    """
    if length % step:
        raise ValueError("length must be a multiple of step")
    pins = (
        identified(
            decode_stream(
                require_non_null(records, "arrived_at"),
                PIN,
                keep=["sequence_number", "arrived_at"],
            )
        )
        .withWatermark("arrived_at", to_interval_string(disorder))
        .select(
            F.window("arrived_at", to_interval_string(step)).alias("slot"),
            "ind",
            "tag_list",
            "sequence_number",
            _arrival_epoch(),
        )
    )
    post_tags = explode_tags(
        deduplicate_salted(pins, ["slot", "ind", "tag_list"]), "slot", "ind"
    )
    windowed_tags = post_tags.select(
        F.window("slot", to_interval_string(length), to_interval_string(step)),
        "tag",
        "ind",
    )
    counts = (
        windowed_tags.dropDuplicates()
        .groupBy("window", "tag")
        .agg(F.count("*").alias("posts"))
    )
    top_tags_table = SnapshotTable(records.sparkSession, table)

    def update_top_tags(updated_counts: DataFrame, label: str) -> None:
        candidates = updated_counts.unionByName(
            top_tags_table.read(updated_counts.schema)
        )
        latest_counts = candidates.groupBy("window_start", "tag").agg(
            F.max("posts").alias("posts")
        )
        top_tags = top_n_per_key(
            latest_counts, ["window_start"], [F.desc("posts"), "tag"], count
        )
        top_tags_table.replace(
            top_tags.select("window_start", "position", "tag", "posts"), label
        )

    return _start_windowed_query(
        _with_window_start(counts, "window_start"), update_top_tags, checkpoint, every
    )
