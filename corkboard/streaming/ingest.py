"""Streaming ingestion of raw records into cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.posts import identified
from corkboard.functions.text import fingerprint
from corkboard.operators.cleaning import PIN_COLUMNS
from corkboard.operators.decoding import decode_stream, validate_stream
from corkboard.records import KINDS, PIN, USER, RecordKind
from corkboard.session import run_concurrently
from corkboard.sources.catalog import CatalogTable
from corkboard.sources.stream import read_file_stream, require_non_null
from corkboard.sources.tables import AppendTable, UpsertTable
from corkboard.streaming.repeats import is_first_seen, with_batch_time
from corkboard.streaming.sinks import StartPosition, append_stream, for_each_batch


def _fan_out(
    records: DataFrame,
    tables: Mapping[RecordKind, AppendTable | CatalogTable],
    checkpoint: str,
    keep: Sequence[str | Column],
    **query_options,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, label: str) -> None:
        def append_kind(kind: RecordKind) -> None:
            tables[kind].append(decode_stream(batch_df, kind, keep), label)

        run_concurrently(batch_df.sparkSession, append_kind, tables)

    return for_each_batch(records, checkpoint, write_batch, **query_options)


def ingest_all(
    records: DataFrame,
    tables: str,
    checkpoint: str,
    *,
    kinds: Sequence[RecordKind] = KINDS,
    keep: Sequence[str | Column] = (),
    start: StartPosition = "earliest",
    every: str | None = None,
) -> StreamingQuery:
    """Route, parse and clean one stream into the append tables ``<tables>/<kind>``.

    ``records`` comes from ``read_file_stream`` or ``read_connector_stream``. ``keep`` lists pass-through columns
    to store with the cleaned ones. A single query reads the stream once and commits its offsets only after
    every table has the batch, so no table can miss records that another consumed. Writes are idempotent: a
    table skips a retried batch it already has. A new checkpoint appends to the existing rows from ``start`` on.
    """
    tables_by_kind = {
        kind: get_ingested_table(records.sparkSession, tables, kind) for kind in kinds
    }
    return _fan_out(records, tables_by_kind, checkpoint, keep, start=start, every=every)


def ingest_into_catalog(
    records: DataFrame,
    tables: str,
    checkpoint: str,
    names: Mapping[RecordKind, str],
    *,
    table_format: str = "parquet",
    archive: Mapping[RecordKind, DataFrame] | None = None,
    start: StartPosition = "earliest",
    every: str | None = None,
) -> StreamingQuery:
    """Like ``ingest_all``, but write to catalog tables of any format, named by ``names`` and stored under ``tables``.

    The cleaned records in ``archive`` are backfilled first, and only on the first run that receives them. Each
    row is tagged with its ``origin``, ``archive`` or ``stream``; a record present in both is stored once per origin.
    """
    spark = records.sparkSession
    tables_by_kind = {
        kind: CatalogTable(spark, name, f"{tables}/{kind.name}", table_format)
        for kind, name in names.items()
    }

    def backfill(kind: RecordKind) -> None:
        tables_by_kind[kind].append(
            archive[kind].withColumn("origin", F.lit("archive")), "archive"
        )

    run_concurrently(spark, backfill, archive or ())
    return _fan_out(
        records,
        tables_by_kind,
        checkpoint,
        [F.lit("stream").alias("origin")],
        start=start,
        every=every,
    )


def ingest_folder(
    spark: SparkSession, source: str, tables: str, checkpoint: str, **options
) -> StreamingQuery:
    """Run ``ingest_all`` on the record files at ``source``."""
    return ingest_all(read_file_stream(spark, source), tables, checkpoint, **options)


def get_ingested_table(
    spark: SparkSession, tables: str, kind: RecordKind
) -> AppendTable:
    """Return the table that ``ingest_all`` writes for ``kind``."""
    return AppendTable(spark, f"{tables}/{kind.name}")


def ingest_kind(
    records: DataFrame, table: str, checkpoint: str, kind: RecordKind, **sink
) -> StreamingQuery:
    """Append the cleaned records of one kind to a table; ``sink`` options are passed to ``append_stream``.

    Restarting with ``kind.with_text_fields(...)`` adds columns to the schema without rewriting existing files.
    """
    return append_stream(decode_stream(records, kind), table, checkpoint, **sink)


def dead_letters(records: DataFrame) -> DataFrame:
    """Return records that are unroutable, unparseable or missing a post id, with the raw payload and the reason."""
    rejected_df = validate_stream(records).filter(F.col("reason").isNotNull())
    return rejected_df.select("sequence_number", "partition_key", "reason", "data")


def divert_dead_letters(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream's ``dead_letters`` to a table."""
    return append_stream(dead_letters(records), table, checkpoint, every=every)


def append_pin_versions(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct cleaned pin to an ``AppendTable`` once, no matter how late its duplicates arrive.

    That rules out a watermark, so the state holds one row per version. Deduplicating with an aggregation lets
    each task combine its duplicates map-side before the shuffle.
    """
    pins = with_batch_time(identified(decode_stream(records, PIN)))
    versions = pins.groupBy(fingerprint(*PIN_COLUMNS)).agg(
        F.first(F.struct(*PIN_COLUMNS)).alias("pin"), is_first_seen().alias("is_new")
    )
    new_versions = versions.filter("is_new").select("pin.*")
    append = AppendTable(records.sparkSession, table).append
    return for_each_batch(
        new_versions, checkpoint, append, output_mode="update", every=every
    )


def latest_users_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that holds each post's latest user record by sequence number."""
    return UpsertTable(spark, path, keys=["ind"], version="sequence_number")


def upsert_users(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert user records into the ``latest_users_table`` at ``table``; batch order does not affect the result."""
    users = identified(
        decode_stream(
            require_non_null(records, "sequence_number"), USER, keep=["sequence_number"]
        )
    )
    return for_each_batch(
        users,
        checkpoint,
        latest_users_table(records.sparkSession, table).upsert,
        every=every,
    )
