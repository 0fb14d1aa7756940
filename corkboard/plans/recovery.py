"""Recovery scenarios for streaming ingestion: restart, checkpoint loss and schema evolution.

Each scenario replays the dataset's archive, interrupts the job at a given time and returns the final table contents.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.operators.joins import union_all
from corkboard.records import KINDS, PIN
from corkboard.sources.dataset import Dataset
from corkboard.sources.plain_tables import open_table
from corkboard.sources.scratch import scratch_path
from corkboard.streaming.ingest import ingest_all, ingest_kind, get_ingested_table
from corkboard.streaming.replay import deliveries

STOP_AT = datetime(2025, 1, 21, tzinfo=UTC)
RESTART_AT = datetime(2025, 1, 24, tzinfo=UTC)


def _read_stored_records(
    spark: SparkSession, tables: str, *extra_cols: str
) -> DataFrame:
    dfs_by_kind = {
        kind.name: get_ingested_table(spark, tables, kind).read() for kind in KINDS
    }
    return union_all(
        df.select("sequence_number", F.lit(kind).alias("kind"), "ind", *extra_cols)
        for kind, df in dfs_by_kind.items()
    )


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Return stored records tagged by run: one before a stop, one resumed after it and one with no new input."""
    tables_root = scratch_path(spark, "tables")
    checkpoint_path = scratch_path(spark, "checkpoint")

    def run_ingestion(stream_df: DataFrame, run_number: int) -> None:
        passthrough_cols = ["sequence_number", F.lit(run_number).alias("run_no")]
        ingest_all(
            stream_df, tables_root, checkpoint_path, keep=passthrough_cols
        ).awaitTermination()

    replay_stages = deliveries(spark, Dataset(spark, data_dir).stream_path, [stop_at])
    run_ingestion(next(replay_stages), 1)
    full_stream_df = next(replay_stages)
    run_ingestion(full_stream_df, 2)
    run_ingestion(full_stream_df, 3)
    return _read_stored_records(spark, tables_root, "run_no")


def stream_fresh_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = STOP_AT,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Return the stored records after the job loses its checkpoint and later restarts from the latest offset."""
    tables_root = scratch_path(spark, "tables")

    def run_ingestion(
        stream_df: DataFrame, checkpoint_path: str, start_position: str
    ) -> None:
        ingest_all(
            stream_df,
            tables_root,
            checkpoint_path,
            keep=["sequence_number"],
            start=start_position,
        ).awaitTermination()

    replay_stages = deliveries(
        spark, Dataset(spark, data_dir).stream_path, [stop_at, restart_at]
    )
    run_ingestion(next(replay_stages), scratch_path(spark, "checkpoint"), "earliest")
    # The first run on the new checkpoint skips past the backlog; the second ingests records that arrive after it.
    new_checkpoint_path = scratch_path(spark, "checkpoint")
    for stream_df in replay_stages:
        run_ingestion(stream_df, new_checkpoint_path, "latest")
    return _read_stored_records(spark, tables_root)


def stream_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = RESTART_AT,
    new_field: str = "board_name",
) -> DataFrame:
    """Return the pin table after the job restarts from the same checkpoint with a field added to its schema."""
    table_path = scratch_path(spark, "table")
    checkpoint_path = scratch_path(spark, "checkpoint")
    replay_stages = deliveries(
        spark, Dataset(spark, data_dir).stream_path, [restart_at]
    )
    for kind, stream_df in zip((PIN, PIN.with_text_fields(new_field)), replay_stages):
        ingest_kind(stream_df, table_path, checkpoint_path, kind).awaitTermination()
    return open_table(spark, table_path)
