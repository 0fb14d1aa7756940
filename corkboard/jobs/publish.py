"""Producer jobs that publish source database rows to the batch topics or the record stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.decoding import extract_stream_post_ids
from corkboard.operators.encoding import encode_stream
from corkboard.operators.joins import union_all
from corkboard.operators.ranking import with_running_total
from corkboard.operators.sampling import (
    SEED,
    sample_posts_with_replacement,
    get_sampled_rows,
)
from corkboard.operators.sequences import compute_range_boundaries, with_range_bucket
from corkboard.records import RecordKind
from corkboard.session import run_concurrently, shuffle_partitions
from corkboard.sources.scratch import materialize
from corkboard.sources.stream import publish_records
from corkboard.sources.tables import AppendTable
from corkboard.sources.topics import publish_topic

# When the streaming pipeline went live. Used as the last arrival time of an empty stream.
STREAM_START_TIME = "2025-01-17T00:00:00Z"


def sample_source_rows(
    sources: Mapping[RecordKind, DataFrame],
    num_samples: int | None = None,
    seed: int = SEED,
) -> dict[RecordKind, DataFrame]:
    """Return each source's rows for the posts selected by ``sample_posts_with_replacement``, once per draw."""
    sampled_df = materialize(sample_posts_with_replacement(sources, num_samples, seed))
    return {kind: get_sampled_rows(sampled_df, kind) for kind in sources}


def publish_to_topics(
    sources: Mapping[RecordKind, DataFrame], topics_root: str
) -> None:
    """Append each source's rows to its topic under ``topics_root``, where the batch jobs read them."""
    spark = next(iter(sources.values())).sparkSession
    run_concurrently(
        spark, lambda kind: publish_topic(sources[kind], topics_root, kind), sources
    )


def publish_to_stream(sources: Mapping[RecordKind, DataFrame], path: str) -> None:
    """Append the rows of all sources as keyed records to a directory that the streaming jobs read."""
    publish_records(
        union_all(
            encode_stream(source_df, kind) for kind, source_df in sources.items()
        ),
        path,
    )


def build_continuation_records(
    sources: Mapping[RecordKind, DataFrame],
    stream_df: DataFrame,
    records_per_second: int = 1000,
) -> DataFrame:
    """Encode ``sources`` as stream records whose sequence numbers and arrival times continue from ``stream_df``.

    Posts are ordered by ascending id. The records of each post are consecutive and follow the order of ``sources``.
    """
    encoded_df = union_all(
        encode_stream(
            source_df,
            kind,
            keep=[F.col(kind.id_field).alias("ind"), F.lit(source_index).alias("turn")],
        )
        for source_index, (kind, source_df) in enumerate(sources.items())
    )
    sorted_records = F.array_sort(
        F.collect_list(F.struct("turn", "partition_key", "data"))
    )
    posts_df = materialize(
        encoded_df.groupBy("ind").agg(sorted_records.alias("records"))
    )
    boundaries = compute_range_boundaries(
        posts_df, F.col("ind"), shuffle_partitions(posts_df.sparkSession)
    )
    bucketed_df = with_range_bucket(posts_df, F.col("ind"), boundaries)
    offsets_df = with_running_total(
        bucketed_df, [], F.col("stretch"), ["ind"], F.size("records")
    )

    last_arrival = F.coalesce(
        F.max("arrived_at"), F.lit(STREAM_START_TIME).cast("timestamp_ltz")
    )
    last_sequence_number, last_arrival_micros = stream_df.agg(
        F.max("sequence_number"), F.unix_micros(last_arrival)
    ).first()
    offset_seconds = F.floor(F.col("weight_before") / records_per_second)
    return offsets_df.select(
        "weight_before", F.posexplode("records").alias("place", "record")
    ).select(
        (
            F.col("weight_before") + F.col("place") + (last_sequence_number or 0) + 1
        ).alias("sequence_number"),
        "record.partition_key",
        "record.data",
        F.timestamp_micros(offset_seconds * 1_000_000 + last_arrival_micros).alias(
            "arrived_at"
        ),
    )


def resend_missing(
    sources: Mapping[RecordKind, DataFrame], stream_df: DataFrame, path: str
) -> None:
    """Append continuation records to ``path`` for the source rows whose ids are missing from ``stream_df``.

    Any streaming job can read ``path``, which may be nested in the stream's directory. The append is idempotent
    for a given last sequence number, so a retry does not duplicate records or sequence numbers.
    """
    delivered_df = materialize(extract_stream_post_ids(stream_df).distinct())

    def find_missing_rows(kind: RecordKind) -> DataFrame:
        delivered_ids_df = delivered_df.filter(F.col("kind") == kind.name).select(
            F.col("ind").alias(kind.id_field)
        )
        return sources[kind].join(delivered_ids_df, kind.id_field, "anti")

    label = f"after-{stream_df.agg(F.max('sequence_number')).first()[0] or 0}"
    records_df = build_continuation_records(
        {kind: find_missing_rows(kind) for kind in sources}, stream_df
    )
    AppendTable(stream_df.sparkSession, path).append(records_df, label)
