"""Readers for the Parquet tables that hold the service's raw records, archives and source exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from corkboard.operators.cleaning import clean
from corkboard.records import GEO, KINDS, PIN, TOPIC_LINE_SCHEMA, USER, RecordKind
from corkboard.sources.stream import read_records

_TABLE_SUFFIX = {"pin": "pins", "geo": "geo", "user": "users"}

# These fields are strings in raw records but timestamps in the source database.
_TIME_FIELDS = ("timestamp", "date_joined")


def source_schema(kind: RecordKind) -> StructType:
    """Return the schema of the source database table for ``kind``."""
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if field.name in _TIME_FIELDS
                else field
            )
            for field in kind.schema
        ]
    )


def raw_table_name(kind: RecordKind) -> str:
    """Return the name of the raw table for ``kind``."""
    return f"raw_{_TABLE_SUFFIX[kind.name]}"


@dataclass(frozen=True)
class Dataset:
    """Reads the tables at ``<folder>/<name>.parquet``, each a file or a directory, with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def raw(self, kind: RecordKind) -> DataFrame:
        """Read raw records, which are parsed but not cleaned."""
        return self._read(raw_table_name(kind), kind.schema)

    def pins(self) -> DataFrame:
        """Return cleaned pin records."""
        return clean(self.raw(PIN), PIN)

    def geo(self) -> DataFrame:
        """Return cleaned geo records."""
        return clean(self.raw(GEO), GEO)

    def users(self) -> DataFrame:
        """Return cleaned user records."""
        return clean(self.raw(USER), USER)

    def source(self, kind: RecordKind) -> DataFrame:
        """Read a table from the producers' source database, with one row per post."""
        return self._read(f"source_{_TABLE_SUFFIX[kind.name]}", source_schema(kind))

    def sources(self) -> dict[RecordKind, DataFrame]:
        """Return all three source tables, keyed by record kind."""
        return {kind: self.source(kind) for kind in KINDS}

    def topic_lines(self) -> DataFrame:
        """Read the archive of JSON lines that landed in topic directories."""
        return self._read("topic_lines", TOPIC_LINE_SCHEMA)

    def stream_records(self) -> DataFrame:
        """Read the archive of stream records."""
        return read_records(self.spark, self.stream_path)

    @property
    def stream_path(self) -> str:
        """Path to the stream record archive, for jobs that read it as a stream."""
        return self.path("stream_records")
