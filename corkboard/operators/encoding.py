"""Serialize source database rows into the JSON records used by the batch and streaming pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from corkboard.functions.times import format_iso_time
from corkboard.records import RecordKind

JSON_OPTIONS = {"ignoreNullFields": "false"}


def serializable_fields(source_df: DataFrame, kind: RecordKind) -> list[Column]:
    """Return the uncleaned fields of ``kind`` in schema order, with timestamps formatted as ISO-8601 strings."""
    timestamp_cols = {
        field.name for field in source_df.schema if field.dataType == TimestampType()
    }
    return [
        (
            format_iso_time(F.col(name)).alias(name)
            if name in timestamp_cols
            else F.col(name)
        )
        for name in kind.schema.names
    ]


def encode_stream(
    source_df: DataFrame, kind: RecordKind, keep: Sequence[Column] = ()
) -> DataFrame:
    """Encode each source row as a stream record, with its route as ``partition_key`` and UTF-8 JSON as ``data``."""
    payload = F.to_json(F.struct(*serializable_fields(source_df, kind)), JSON_OPTIONS)
    return source_df.select(
        F.lit(kind.route).alias("partition_key"),
        payload.cast("binary").alias("data"),
        *keep,
    )
