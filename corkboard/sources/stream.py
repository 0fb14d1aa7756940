"""I/O for the stream that multiplexes all three record kinds: ``sequence_number, partition_key, data, arrived_at``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.records import STREAM_RECORD_SCHEMA
from corkboard.sources.folders import Folder

# Caps the micro-batch size when a file source has a backlog, which bounds the work reprocessed after a failure.
BYTES_PER_BATCH = 256 * 2**30

# By default, a file source skips files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Allowed lateness for records delivered out of arrival order, e.g. when one shard lags behind another.
WATERMARK_DELAY = timedelta(minutes=10)

_OPTIONAL_COLUMNS = ("sequence_number", "arrived_at")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read stream records from a Parquet file or directory as a batch DataFrame."""
    return (
        spark.read.schema(STREAM_RECORD_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_file_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None = BYTES_PER_BATCH
) -> DataFrame:
    """Stream records from a single Parquet file, or recursively from a directory as new files arrive."""
    reader = spark.readStream.schema(STREAM_RECORD_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    source = Folder(spark, path)
    if not source.is_file():
        return reader.parquet(source.path)
    # The file source only accepts a single file if its path is a glob pattern.
    parent, separator, file_name = source.path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{file_name}}}")


def read_connector_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from any connector on the cluster. See ``to_stream_records`` for ``column_mapping``."""
    return to_stream_records(
        spark.readStream.format(source_format).options(**options).load(), column_mapping
    )


def to_stream_records(
    source_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert a connector's rows to the stream record schema.

    ``column_mapping`` maps record columns to connector columns where the names differ, e.g. for Kafka:
    ``{"sequence_number": "offset", "partition_key": "key", "data": "value", "arrived_at": "timestamp"}``.

    Only ``partition_key`` and ``data`` are required. ``sequence_number`` and ``arrived_at`` are null if they
    are missing or can't be cast, in which case jobs that depend on them fail with a descriptive error.
    """
    source_names = {field.name: field.name for field in STREAM_RECORD_SCHEMA} | dict(
        column_mapping or {}
    )
    missing_columns = {
        name: F.lit(None)
        for name in _OPTIONAL_COLUMNS
        if source_names[name] == name and name not in source_df.columns
    }
    return source_df.withColumns(missing_columns).select(
        *(
            F.col(source_names[field.name]).try_cast(field.dataType).alias(field.name)
            for field in STREAM_RECORD_SCHEMA
        )
    )


def require_non_null(records: DataFrame, column: str) -> DataFrame:
    """Fail the query on a null in ``column``, for jobs that would otherwise silently produce wrong results."""
    null_error = F.raise_error(
        f"this job goes by {column}, but a record has none that fits 64 bits"
    )
    return records.withColumn(column, F.coalesce(column, null_error))


def publish_records(records: DataFrame, path: str) -> None:
    """Append records to a directory that ``read_file_stream`` can consume."""
    records.write.mode("append").parquet(path)
