"""Parse topic lines and stream records into typed raw records. Batch and streaming share this parser."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from corkboard.operators.cleaning import clean
from corkboard.records import KINDS, DEFAULT_TOPIC_PARTITION, RecordKind

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel field that marks the end of the input. Its name is random so that no record can spoof it.
_END = f"_{uuid4().hex[:12]}"

# Matches a control character or an invalid escape, either of which can abort parsing of a JSON string.
_BREAK_IN_STRING = r'[\x00-\x1f\\](?!["\\/bfnrt]|u\p{XDigit}{4})'


def _with_json_object(
    rows: DataFrame, text: Column, schema: DataType, name: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``, which is null unless it is a single UTF-8 JSON object.

    ``from_json`` stops at the first closing brace and ignores trailing content. Parsing the text as the
    first of two array elements forces it to consume the whole input. It also treats a malformed string as
    a bad field and continues, so the few inputs that might contain one are validated a second time.
    """
    wrapped = F.concat(
        F.lit("["), F.try_validate_utf8(text), F.lit(f',{{"{_END}":true}}]')
    )
    items = F.col(name)
    has_valid_strings = (
        ~text.rlike(_BREAK_IN_STRING) | F.json_array_length(wrapped).isNotNull()
    )
    is_valid = (
        (F.size(items) == 2) & F.get(items, 1)[_END].isNotNull() & has_valid_strings
    )
    parsed_df = rows.withColumn(
        name, F.from_json(wrapped, ArrayType(schema), _STANDARD_JSON)
    )
    # A generator blocks predicate pushdown, so downstream filters can't make Spark parse the text twice.
    return parsed_df.withColumn(
        name, F.explode_outer(F.when(is_valid, F.slice(items, 1, 1)))
    )


def _with_record(
    rows: DataFrame, text: Column, fields: Sequence[StructField]
) -> DataFrame:
    return _with_json_object(
        rows, text, StructType([*fields, StructField(_END, BooleanType())]), "record"
    )


def with_json_fields(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``fields``, a map of the top-level keys and values in ``text``, or null if it isn't a JSON object."""
    return _with_json_object(rows, text, MapType(StringType(), VariantType()), "fields")


def parse_records(rows: DataFrame, column: str, kind: RecordKind) -> DataFrame:
    """Replace a column of JSON text or UTF-8 bytes with the schema fields of ``kind``, keeping every row.

    Missing or wrongly typed fields are null. If the text isn't a JSON object, all fields are null.
    """
    other_cols = [name for name in rows.columns if name != column]
    parsed_df = _with_record(rows, F.col(column).cast("string"), kind.schema.fields)
    return parsed_df.select("record.*", *other_cols).drop(_END)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"(?U)\S")


def parse_lines(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Apply ``parse_records`` to the ``line`` column of a JSON Lines file, skipping blank lines."""
    return parse_records(lines.filter(~_is_blank(F.col("line"))), "line", kind)


def _matches_topic(kind: RecordKind) -> Column:
    return (F.col("topic") == kind.topic) & (
        F.col("partition_no") == DEFAULT_TOPIC_PARTITION
    )


def _matches_route(kind: RecordKind) -> Column:
    return F.col("partition_key") == kind.route


def decode_lines(
    lines: DataFrame, kind: RecordKind, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Parse and clean the archived topic lines of one kind, appending the columns in ``keep``."""
    return clean(
        parse_lines(lines.filter(_matches_topic(kind)).select("line", *keep), kind),
        kind,
    )


def decode_stream(
    records: DataFrame, kind: RecordKind, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Parse and clean the stream records of one kind, appending the columns in ``keep``."""
    return clean(
        parse_records(
            records.filter(_matches_route(kind)).select("data", *keep), "data", kind
        ),
        kind,
    )


def _with_post_id(
    rows: DataFrame, text: Column, is_kind: Callable[[RecordKind], Column]
) -> DataFrame:
    """Add ``record``, ``kind`` and ``ind`` to rows of all kinds in a single pass that parses only the id fields."""
    id_fields = sorted({kind.id_field for kind in KINDS})
    parsed_df = _with_record(
        rows, text, [StructField(name, LongType()) for name in id_fields]
    )
    return parsed_df.withColumns(
        {
            "kind": F.coalesce(*(F.when(is_kind(kind), kind.name) for kind in KINDS)),
            "ind": F.coalesce(
                *(
                    F.when(is_kind(kind), F.col("record")[kind.id_field])
                    for kind in KINDS
                )
            ),
        }
    )


def with_declared_id(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``ind``, the numeric or quoted id in a JSON object of any kind. The pin id field takes precedence."""
    id_fields = list(dict.fromkeys(kind.id_field for kind in KINDS))
    parsed_df = _with_record(
        rows, text, [StructField(name, LongType()) for name in id_fields]
    )
    parsed_df = parsed_df.withColumnRenamed("record", "numbers")

    def may_be_quoted(name: str) -> Column:
        """Return false for a number, null if the field is definitely absent, and true otherwise."""
        may_have_field = text.contains(f'"{name}"') | text.contains(
            "\\u"
        )  # Unicode escapes can encode any name.
        return F.when(F.col("numbers")[name].isNotNull(), False).when(
            may_have_field, True
        )

    text_to_reparse = F.when(F.coalesce(*map(may_be_quoted, id_fields)), text)
    parsed_df = _with_record(
        parsed_df,
        text_to_reparse,
        [StructField(name, StringType()) for name in id_fields],
    )

    def extract_id(name: str) -> Column:
        quoted = F.col("record")[name]
        return F.coalesce(
            F.col("numbers")[name],
            F.when(quoted.rlike(r"^[0-9]+\z"), quoted.try_cast("bigint")),
        )

    return parsed_df.select(
        *rows.columns, F.coalesce(*map(extract_id, id_fields)).alias("ind")
    )


def extract_line_post_ids(lines: DataFrame) -> DataFrame:
    """Return only ``kind`` and ``ind`` for the rows that ``decode_lines`` produces across all kinds."""
    line = F.col("line")
    return (
        _with_post_id(lines.filter(~_is_blank(line)), line, _matches_topic)
        .select("kind", "ind")
        .dropna(subset="kind")
    )


def with_post_ids(records: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Return ``kind``, ``ind`` and ``keep`` for every stream record. Unknown routes get a null kind and id."""
    return _with_post_id(records, F.col("data").cast("string"), _matches_route).select(
        "kind", "ind", *keep
    )


def extract_stream_post_ids(
    records: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return only ``kind``, ``ind`` and ``keep`` for the rows that ``decode_stream`` produces across all kinds."""
    return with_post_ids(records, keep).dropna(subset="kind")


def _rejection_reason(unknown_kind_reason: str, is_empty: Column, empty: str) -> Column:
    return (
        F.when(F.col("kind").isNull(), unknown_kind_reason)
        .when(is_empty, empty)
        .when(F.col("record").isNull(), "malformed")
        .when(F.col("ind").isNull(), "no_id")
        .alias("reason")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid line, else ``unread``, ``blank``, ``malformed`` or ``no_id``."""
    line = F.col("line")
    reason = _rejection_reason("unread", _is_blank(line), "blank")
    return _with_post_id(lines, line, _matches_topic).select(*lines.columns, reason)


def validate_stream(records: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid record, else ``unknown_route``, ``empty``, ``malformed`` or ``no_id``."""
    data = F.col("data")
    reason = _rejection_reason(
        "unknown_route", data.isNull() | (F.length(data) == 0), "empty"
    )
    return _with_post_id(records, data.cast("string"), _matches_route).select(
        *records.columns, reason
    )
