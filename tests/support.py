"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corkboard.operators.cleaning import clean
from corkboard.records import (
    GEO,
    PIN,
    STREAM_RECORD_SCHEMA,
    TOPIC_LINE_SCHEMA,
    USER,
    RecordKind,
)
from corkboard.sources.dataset import source_schema

TABLE_SCHEMAS = {
    "raw_pins": PIN.schema,
    "raw_geo": GEO.schema,
    "raw_users": USER.schema,
    "topic_lines": TOPIC_LINE_SCHEMA,
    "stream_records": STREAM_RECORD_SCHEMA,
    "source_pins": source_schema(PIN),
    "source_geo": source_schema(GEO),
    "source_users": source_schema(USER),
}

NOON = datetime(2025, 1, 20, 12, tzinfo=UTC)

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BLOB": "binary",
    "DOUBLE[]": "array<double>",
}


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def strip_timezone(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=None)


def to_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_dataset(folder: Path, **rows_by_table) -> str:
    """Write a Parquet dataset to ``folder`` and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def table(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_cleaned_df(spark, kind: RecordKind, rows) -> DataFrame:
    return clean(table(spark, rows, kind.schema), kind)


def write_stream_file(folder: Path, records) -> None:
    """Add a Parquet file to a stream source directory.

    Each record is (minutes after ``NOON``, partition key, payload). Dict payloads are serialized as JSON.
    """
    folder.mkdir(exist_ok=True)
    base_sequence_number = 1000 * len(list(folder.iterdir()))
    rows = [
        (
            sequence_number,
            key,
            json.dumps(payload).encode() if isinstance(payload, dict) else payload,
            at(minutes),
        )
        for sequence_number, (minutes, key, payload) in enumerate(
            records, base_sequence_number + 1
        )
    ]
    pq.write_table(to_arrow_table(rows, STREAM_RECORD_SCHEMA), folder / "_unfinished")
    (folder / "_unfinished").rename(folder / f"{base_sequence_number}.parquet")


def create_topic_lines_df(spark, lines) -> DataFrame:
    """Create a DataFrame of topic lines, all in topic partition 0.

    Each line is (days after ``NOON``, topic, payload). Dict payloads are serialized as JSON.
    """
    rows = [
        (
            offset,
            topic,
            0,
            NOON + timedelta(days),
            json.dumps(line) if isinstance(line, dict) else line,
        )
        for offset, (days, topic, line) in enumerate(lines, 1)
    ]
    return table(spark, rows, TOPIC_LINE_SCHEMA)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order and float rounding."""
    actual_counts, expected_counts = (
        Counter(map(_hashable, rows.collect() if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    )

    def sort_rows(row_counts: Counter) -> list[tuple]:
        return sorted(
            row_counts.elements(),
            key=lambda row: repr([cell for cell in row if type(cell) is not float]),
        )

    extra = sort_rows(actual_counts - expected_counts)
    missing = sort_rows(expected_counts - actual_counts)
    approx_missing = [
        tuple(
            pytest.approx(cell, rel=1e-9) if type(cell) is float else cell
            for cell in row
        )
        for row in missing
    ]
    matches = extra == approx_missing
    assert (
        matches
    ), f"{len(extra)} unexpected rows {extra[:5]}; {len(missing)} missing rows {missing[:5]}"


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def fetch_sql_rows(sql: str, data_dir) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def get_reference_sql(query) -> str | None:
    """Return a named query's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    try:
        return getattr(
            import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types)), (
        result_df.dtypes,
        expected.columns,
        expected_types,
    )
    assert_same_rows(result_df, expected.fetchall())


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
