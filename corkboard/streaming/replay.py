"""Replay of archived records through streaming jobs in arrival order, for backfills and test runs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.functions.times import to_microseconds
from corkboard.operators.sequences import compute_range_boundaries, with_range_bucket
from corkboard.session import shuffle_partitions
from corkboard.sources.folders import Folder
from corkboard.sources.scratch import scratch_path
from corkboard.sources.stream import read_file_stream, require_non_null
from corkboard.sources.tables import AppendTable
from corkboard.streaming.sinks import for_each_batch

# Limits how much one replayed batch adds to each state partition before the watermark can evict it.
RECORDS_PER_PARTITION = 500_000

_LEAST_PARTS = 2
_EPOCH = datetime.fromtimestamp(0, UTC)
_PART = "stretch="


def _compute_boundaries(
    records: DataFrame, cut_at: Sequence[datetime] | None
) -> list[float]:
    if cut_at is not None:
        return [float(to_microseconds(timestamp - _EPOCH)) for timestamp in cut_at]
    num_parts = math.ceil(
        records.count()
        / (RECORDS_PER_PARTITION * shuffle_partitions(records.sparkSession))
    )
    return compute_range_boundaries(
        records, F.unix_micros("arrived_at"), max(num_parts, _LEAST_PARTS)
    )


def _write_parts(
    records: DataFrame, cut_at: Sequence[datetime] | None, path: str
) -> None:
    boundaries = _compute_boundaries(records, cut_at)
    with_range_bucket(
        records, F.unix_micros("arrived_at"), boundaries
    ).write.partitionBy("stretch").parquet(path)
    for partition_id in range(len(boundaries) + 1):
        partition_dir = Folder(records.sparkSession, f"{path}/{_PART}{partition_id}")
        if not partition_dir.exists():
            records.limit(0).write.parquet(partition_dir.path)


def deliveries(
    spark: SparkSession,
    archive: str,
    cut_at: Sequence[datetime] | None = None,
    folder: str | None = None,
) -> Iterator[DataFrame]:
    """Move one partition of ``archive`` at a time into a file stream's source, yielding that stream after each.

    The archive is split at the ascending, timezone-aware timestamps ``cut_at``, or else into equal partitions
    of bounded size. Each partition is one micro-batch, so arrival order is preserved regardless of file order.

    Partitions are staged in ``folder``, which defaults to scratch space. Reusing a folder resumes from the
    in-progress partition, then continues with any files added to the archive since.
    """
    folder = folder or scratch_path(spark, "replay")
    staging_table = AppendTable(spark, f"{folder}/waiting")
    source_dir = Folder(spark, f"{folder}/arrived").create()

    def stage_batch(records: DataFrame, label: str) -> None:
        staging_table.commit(partial(_write_parts, records, cut_at), label)

    new_records = require_non_null(
        read_file_stream(spark, archive, bytes_per_batch=None), "arrived_at"
    )
    for_each_batch(
        new_records, f"{folder}/intake", stage_batch, read_once=False
    ).awaitTermination()

    stream = read_file_stream(spark, source_dir.path, bytes_per_batch=None)
    if source_dir.names():
        yield stream
    for commit in staging_table.commits():
        commit_dir = Folder(spark, commit.path)
        for partition_id in sorted(
            int(name.removeprefix(_PART))
            for name in commit_dir.names()
            if name.startswith(_PART)
        ):
            (commit_dir / f"{_PART}{partition_id}").rename_to(
                source_dir / f"part-{commit.number}-{partition_id}"
            )
            yield stream


def replay(
    spark: SparkSession,
    archive: str,
    *jobs: Callable[[DataFrame], StreamingQuery],
    folder: str | None = None,
) -> None:
    """Run ``jobs`` over all ``deliveries`` of ``archive``. They stop after each and resume from their checkpoints."""
    for stream in deliveries(spark, archive, folder=folder):
        for query in [start_job(stream) for start_job in jobs]:
            query.awaitTermination()
