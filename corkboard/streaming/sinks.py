"""Streaming sinks with exactly-once semantics across restarts.

Every job takes ``every``, a trigger interval such as ``"30 seconds"``. Without it the job processes all
available records and stops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corkboard.session import state_sized_to_machine
from corkboard.sources.catalog import add_missing_columns
from corkboard.sources.folders import Folder

StartPosition = Literal["earliest", "latest"]

_log = logging.getLogger(__name__)


def _build_writer(
    rows: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_stream(
    rows: DataFrame,
    table: str,
    checkpoint: str,
    *,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
    catalog_name: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append ``rows`` to the directory ``table`` using the format's native exactly-once sink.

    With ``catalog_name`` the table is also registered in the catalog, and any new columns in ``rows`` are added
    to its schema. Spark's file sink permanently ties a table to one checkpoint; ``for_each_batch`` does not.
    """
    _reject_new_checkpoint(rows.sparkSession, table, checkpoint)
    writer = (
        _build_writer(rows, checkpoint, every)
        .format(table_format)
        .options(path=table, mergeSchema=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if catalog_name:
        add_missing_columns(rows, catalog_name)
    with state_sized_to_machine(rows.sparkSession):
        return writer.toTable(catalog_name) if catalog_name else writer.start()


def _reject_new_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Raise if a new checkpoint targets an existing file sink.

    The sink skips batch ids it has already committed, and a new checkpoint restarts them from 0.
    """
    if (
        not Folder(spark, f"{checkpoint}/metadata").exists()
        and Folder(spark, f"{table}/_spark_metadata").names()
    ):
        raise ValueError(
            f"{table} was written with another checkpoint, and would silently lose records with this one"
        )


def for_each_batch(
    rows: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, str], None],
    *,
    output_mode: str = "append",
    start: StartPosition = "earliest",
    every: str | None = None,
    read_once: bool = True,
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and a commit label to use as an idempotency key.

    The label is stable when a batch is retried after a failure, and unique across checkpoints.
    ``start`` applies only to a new checkpoint; ``latest`` requires ``rows`` to be stateless.
    Disable ``read_once`` for file batches that are too large to cache.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    progress_path = f"{checkpoint}/progress"
    identity_dir = Folder(rows.sparkSession, f"{checkpoint}/identity")
    if not identity_dir.names():
        if start == "latest":
            # No-op batches advance the committed offsets past the backlog without scanning it.
            _build_writer(rows, progress_path, None).foreachBatch(
                lambda batch_df, batch_id: None
            ).start().awaitTermination()
        (identity_dir / uuid4().hex).create()
    checkpoint_id = identity_dir.names()[0]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{checkpoint_id}-{batch_id}"
        if not read_once:
            write(batch_df, label)
            return
        # Persist and count so the source is read and any state is updated exactly once, whatever ``write`` does.
        batch_df.persist()
        try:
            row_count = batch_df.count()
            _log.info("batch %d of %s has %d rows", batch_id, checkpoint, row_count)
            # Write the first batch even if it is empty, so that the output tables are created.
            if row_count or batch_id == 0:
                write(batch_df, label)
        finally:
            batch_df.unpersist()

    with state_sized_to_machine(rows.sparkSession):
        return (
            _build_writer(rows, progress_path, every)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )
