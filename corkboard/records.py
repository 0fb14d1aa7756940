"""Schemas for the three record kinds that make up a post and their two transports (topics and the stream)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class RecordKind:
    """A record type, with its JSON schema, topic name and stream partition key (``route``)."""

    name: str
    topic: str
    route: str
    id_field: str
    schema: StructType

    def with_text_fields(self, *names: str) -> RecordKind:
        """Return a copy with extra string fields, for when producers extend the schema."""
        new_fields = [StructField(name, StringType()) for name in names]
        return replace(self, schema=StructType([*self.schema.fields, *new_fields]))


# Field names, field order and routes match what the producers send.
PIN = RecordKind(
    name="pin",
    topic="posts.pin",
    route="df_pin",
    id_field="index",
    schema=_schema(
        index=LongType(),
        unique_id=StringType(),
        title=StringType(),
        description=StringType(),
        poster_name=StringType(),
        follower_count=StringType(),
        tag_list=StringType(),
        is_image_or_video=StringType(),
        image_src=StringType(),
        downloaded=IntegerType(),
        save_location=StringType(),
        category=StringType(),
    ),
)
GEO = RecordKind(
    name="geo",
    topic="posts.geo",
    route="df_geo",
    id_field="ind",
    schema=_schema(
        ind=LongType(),
        timestamp=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        country=StringType(),
    ),
)
USER = RecordKind(
    name="user",
    topic="posts.user",
    route="df_user",
    id_field="ind",
    schema=_schema(
        ind=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        age=IntegerType(),
        date_joined=StringType(),
    ),
)
KINDS = (PIN, GEO, USER)

# The only topic partition that producers write to and jobs read from.
DEFAULT_TOPIC_PARTITION = 0

TOPIC_LINE_SCHEMA = _schema(
    line_offset=LongType(),
    topic=StringType(),
    partition_no=IntegerType(),
    landed_at=TimestampType(),
    line=StringType(),
)
STREAM_RECORD_SCHEMA = _schema(
    sequence_number=LongType(),
    partition_key=StringType(),
    data=BinaryType(),
    arrived_at=TimestampType(),
)
