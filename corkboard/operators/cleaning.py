"""Cleaning rules shared by the batch and streaming pipelines.

Each rule is a single projection: it keeps every row, never fails on a dirty value, needs no shuffle or state,
and costs nothing for columns that a query prunes. Columns outside the declared schema, such as a
sequence number or a newly added field, are passed through after the cleaned columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from corkboard.functions.followers import literal_follower_count
from corkboard.functions.text import ERROR_MARKER, first_path
from corkboard.functions.times import parse_iso_time
from corkboard.records import GEO, PIN, USER, RecordKind

# Columns of a cleaned pin, in the same order as in the stored tables.
PIN_COLUMNS = (
    "ind",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "poster_name",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
    "category",
)

# Stored user names have two spaces between the first and the last name.
NAME_SEPARATOR = "  "


def clean_pins(raw: DataFrame) -> DataFrame:
    """Replace the error marker with null, parse follower counts and extract the path from ``save_location``."""
    conversions = {
        "ind": F.col(PIN.id_field).try_cast("bigint"),
        "follower_count": literal_follower_count(F.col("follower_count")),
        "save_location": first_path(F.col("save_location")),
    }
    return (
        raw.replace(ERROR_MARKER, None)
        .withColumns(conversions)
        .select(*PIN_COLUMNS, *_extra_columns(raw, PIN))
    )


def clean_geo(raw: DataFrame) -> DataFrame:
    """Parse the post timestamp and build the ``coordinates`` array as [latitude, longitude]."""
    return raw.select(
        "ind",
        "country",
        F.array("latitude", "longitude").alias("coordinates"),
        _parse_time_column(raw, "timestamp"),
        *_extra_columns(raw, GEO),
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Parse the sign-up timestamp and concatenate first and last name into ``user_name`` (null if either is null)."""
    return raw.select(
        "ind",
        F.concat("first_name", F.lit(NAME_SEPARATOR), "last_name").alias("user_name"),
        "age",
        _parse_time_column(raw, "date_joined"),
        *_extra_columns(raw, USER),
    )


_CLEANERS = {PIN.name: clean_pins, GEO.name: clean_geo, USER.name: clean_users}


def clean(raw: DataFrame, kind: RecordKind) -> DataFrame:
    """Apply the cleaning rules for ``kind`` to raw records."""
    return _CLEANERS[kind.name](raw)


def _parse_time_column(raw: DataFrame, name: str) -> Column:
    if raw.schema[name].dataType == TimestampType():
        return F.col(name)
    return parse_iso_time(F.col(name)).alias(name)


def _extra_columns(raw: DataFrame, kind: RecordKind) -> list[str]:
    return [name for name in raw.columns if name not in kind.schema.names]
