"""Read and write topics stored as JSON lines in ``<root>/topics/<topic>/partition=<number>/*.json``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date
from corkboard.operators.decoding import parse_lines
from corkboard.operators.encoding import JSON_OPTIONS, serializable_fields
from corkboard.records import KINDS, DEFAULT_TOPIC_PARTITION, RecordKind
from corkboard.sources.folders import Folder
from corkboard.sources.stream import UNLIMITED_FILE_AGE, BYTES_PER_BATCH
from corkboard.sources.task_files import create_file

_LINE_OPTIONS = {"pathGlobFilter": "*.json", "lineSep": "\n"}
_DATE_IN_FILE_NAME = r"^(\d{4}-\d{2}-\d{2})-"
_EMPTY_TOPIC_PLACEHOLDER = "%"


def topic_path(root: str, kind: RecordKind) -> str:
    """Return the path of the topic's default partition, the only one that jobs read."""
    return f"{root}/topics/{kind.topic}/partition={DEFAULT_TOPIC_PARTITION}"


def read_topic_lines(spark: SparkSession, root: str, kind: RecordKind) -> DataFrame:
    """Read a topic's unparsed lines into a ``line`` column."""
    return spark.read.options(**_LINE_OPTIONS).text(topic_path(root, kind)).toDF("line")


def read_topic(spark: SparkSession, root: str, kind: RecordKind) -> DataFrame:
    """Read a topic's raw records with the declared schema. Lines that aren't JSON objects become all-null rows."""
    return parse_lines(read_topic_lines(spark, root, kind), kind)


def _landing_date() -> Column:
    file_name_date = F.regexp_extract("_metadata.file_name", _DATE_IN_FILE_NAME, 1)
    modification_date = utc_date(F.col("_metadata.file_modification_time"))
    return F.coalesce(
        F.when(file_name_date != "", file_name_date).try_cast("date"), modification_date
    )


def read_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all topics and partitions as ``topic``, ``partition_no``, ``landed_date``, ``line`` and ``file_name``."""
    lines = spark.read.options(**_LINE_OPTIONS, recursiveFileLookup=True).text(
        f"{root}/topics"
    )
    file_name = F.url_decode(
        F.replace(
            F.substring_index("_metadata.file_path", "/", -3), F.lit("+"), F.lit("%2B")
        )
    )
    topic = F.substring_index(file_name, "/", 1)
    topic = F.when(topic == _EMPTY_TOPIC_PLACEHOLDER, "").otherwise(
        F.coalesce(F.try_url_decode(topic), topic)
    )
    return lines.select(
        topic.alias("topic"),
        F.regexp_extract(file_name, r"/partition=(-?\d+)/", 1)
        .try_cast("int")
        .alias("partition_no"),
        _landing_date().alias("landed_date"),
        F.col("value").alias("line"),
        file_name.alias("file_name"),
    )


def read_topic_stream(spark: SparkSession, root: str, kind: RecordKind) -> DataFrame:
    """Stream a topic's unprocessed files, parsed as in ``read_topic``, with the landing date as ``load_date``.

    The landing date comes from the file name's date prefix, falling back to the file's UTC modification date.
    """
    reader = spark.readStream.options(
        **_LINE_OPTIONS,
        maxBytesPerTrigger=BYTES_PER_BATCH,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    lines = reader.text(topic_path(root, kind))
    return parse_lines(
        lines.select(F.col("value").alias("line"), _landing_date().alias("load_date")),
        kind,
    )


def publish_topic(source_df: DataFrame, root: str, kind: RecordKind) -> None:
    """Append the rows of a source table to its topic, one JSON object per line."""
    records = source_df.select(*serializable_fields(source_df, kind))
    records.write.options(**JSON_OPTIONS).mode("append").json(topic_path(root, kind))


def _escape_topic_name(topic: Column) -> Column:
    """Escape a topic name to prevent path traversal and keep Spark from treating its directory as hidden."""
    url_encoded = F.replace(F.url_encode(topic), F.lit("+"), F.lit("%20"))
    escaped = F.regexp_replace(
        F.regexp_replace(url_encoded, r"^\.", "%2E"), "^_", "%5F"
    )
    return F.when(topic != "", escaped).otherwise(_EMPTY_TOPIC_PLACEHOLDER)


def write_topic_files(lines: DataFrame, root: str, prefix: Column) -> None:
    """Append ``topic``, ``partition_no``, ``line`` rows to the topics under ``root``, in files named by ``prefix``.

    Spark's text writer can't name its files ``*.json``, so each task writes its own files directly, one per
    topic, partition and prefix in its input. A retried task overwrites its earlier output.
    """
    spark = lines.sparkSession
    topics_uri = Folder(spark, f"{root}/topics").uri
    run_id = uuid4().hex

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file"])
            for file_prefix, (start, end) in zip(
                file_runs.values.to_pylist(),
                pairwise([0, *file_runs.run_ends.to_pylist()]),
            ):
                yield file_prefix, b"".join(
                    batch["line"][start:end].to_numpy(zero_copy_only=False)
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_prefix, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            with create_file(
                f"{topics_uri}/{file_prefix}-{run_id}-{TaskContext.get().partitionId()}.json"
            ) as stream:
                stream.writelines(chunk for _, chunk in chunks)
            yield pa.record_batch({"file": [file_prefix]})

    file_col = F.format_string(
        "%s/partition=%d/%s", _escape_topic_name(F.col("topic")), "partition_no", prefix
    )
    # Replace embedded newlines with carriage returns, which are equivalent in JSON but don't split the line.
    line_col = F.concat(F.replace("line", F.lit("\n"), F.lit("\r")), F.lit("\n")).cast(
        "binary"
    )
    sorted_df = (
        lines.select(file_col.alias("file"), line_col.alias("line"))
        .dropna()
        .sortWithinPartitions("file")
    )
    sorted_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    for kind in KINDS:
        Folder(spark, topic_path(root, kind)).create()


def land_lines(lines: DataFrame, root: str, by_day: bool = False) -> None:
    """Restore archived topic lines as files, keeping any existing files.

    With ``by_day``, files are split by landing date and prefixed with that date for ``read_topic_stream``.
    """
    write_topic_files(
        lines,
        root,
        utc_date(F.col("landed_at")).cast("string") if by_day else F.lit("restored"),
    )
