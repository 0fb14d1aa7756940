"""Write WARC archives, make whole-file gzip archives seekable, and read records through their index.

Tasks open files directly, so folders must be on storage that Arrow can reach from every executor: a shared
mount, HDFS, S3 or GCS. File names are derived from the input, so a retried task overwrites its own file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.batches import map_batches
from corkboard.llm.columns import look_up, sanitize_text
from corkboard.llm.warc_records import (
    RECORD_END,
    DamagedArchiveError,
    RecordHeader,
    format_record,
    extract_payload,
    read_block,
    read_header,
)
from corkboard.operators.joins import HotKeys, detect_hot_keys
from corkboard.session import shuffle_partitions
from corkboard.sources.folders import Folder
from corkboard.sources.scratch import materialize, stored_result
from corkboard.sources.task_files import create_file, open_file

INDEX_SUFFIX = ".index.jsonl"

_INDEX = "file string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORDS = (
    "record_type string, record_id string, url string, refers_to_record string, stated_digest string, "
    "page_id string, payload binary"
)
# The WARC header fields that populate those columns, in the same order.
_RECORD_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-target-uri",
    "warc-refers-to",
    "warc-payload-digest",
    "warc-page-id",
)

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC, _GZIP_FRAMING = b"\x1f\x8b", 31

# Compressed bytes per contiguous archive split read by one task, and records per batch returned to Spark.
_STRETCH_BYTES = 1 << 20
_RECORDS_PER_BATCH = 128


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 in upper-case base32, the encoding used in WARC headers."""
    # Every ten hexadecimal digits map to eight base32 digits.
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["original"] is not None
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _SAME_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http;msgtype=response",
    }
    size = len(page["payload"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return format_record(
        fields, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def _with_original_id(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the highest id with the same payload, to duplicate pages. Groups digests, not payloads."""
    digests = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("count")
    )
    duplicates, hot_keys = detect_hot_keys(
        digest_counts.filter(F.col("count") > 1), ["digest"]
    )
    revisits = hot_keys.join(digests, duplicates).filter(
        ~F.col("page_id").eqNullSafe(F.col("original"))
    )
    revisits = materialize(revisits.select("page_id", "digest", "original").distinct())
    return look_up(payloads, F.col("digest"), revisits, "original")


@stored_result
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Add one whole-file gzip archive per task to ``folder``. Returns each archive's ``path`` and ``records``.

    Every row of ``page_id``, ``url`` and ``html`` becomes a record, including duplicate rows. Among pages with
    identical payloads of at least ``min_revisit_bytes``, those with the highest id are written as responses and
    the rest as revisits that omit the payload. A null id sorts lowest, null html is treated as empty, and a null
    or empty URL becomes ``about:blank``. Empty input produces no files.
    """
    prefix = (
        f"{Folder(pages.sparkSession, folder).create().uri}/pages-{uuid4().hex[:12]}"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, record_count = _rows(batches), 0
        if (first_row := next(rows, None)) is None:
            return
        path = f"{prefix}-{TaskContext.get().partitionId():06}.warc.gz"
        with create_file(path) as file, gzip.GzipFile(
            "", "wb", level, file, mtime=0
        ) as archive:
            for page in chain([first_row], rows):
                archive.write(_format_page_record(page, warc_date))
                record_count += 1
        yield [[path], [record_count]]

    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    with_originals = _with_original_id(
        payloads.withColumn("digest", payload_digest("payload")), min_revisit_bytes
    )
    return map_batches(with_originals, write_partition, "path string, records bigint")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _write_gzip_member(
    header: RecordHeader, source: BinaryIO, target: BinaryIO, level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    try:
        for chunk in chain(
            [header.raw], read_block(source, header.block_bytes), [RECORD_END]
        ):
            target.write(compressor.compress(chunk))
    finally:
        target.write(compressor.flush())


def _normalise_file(
    source: str, folder: str, level: int
) -> tuple[str, str, int, str | None]:
    stem = re.sub(r"^[._]+|(\.warc)?(\.gz)?$", "", posixpath.basename(source))
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    path = f"{folder}/{name}"
    record_count = 0
    error_message = None
    with open_file(source) as source_file, create_file(path) as archive, create_file(
        path + INDEX_SUFFIX
    ) as index:
        stream = io.BufferedReader(source_file)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            while header := read_header(stream):
                offset = archive.tell()
                _write_gzip_member(header, stream, archive, level)
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_type": header.fields.get("warc-type"),
                    "record_id": header.fields.get("warc-record-id"),
                    "url": header.fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
        except (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return source, path, record_count, error_message


@stored_result
def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each file in the ``path`` column into ``folder`` with one gzip member per record and a sidecar index.

    A whole-file gzip archive isn't splittable, so a single task decompresses it once, holding one header and one
    chunk in memory at a time; afterwards any task can read any record. Multi-member and uncompressed files are
    also supported. Headers and blocks are preserved byte for byte. Null and duplicate paths are skipped.

    Returns each file's ``source``, new ``path``, ``records`` and ``damage``. ``damage`` is null unless the file
    couldn't be read to the end, in which case it holds the error and the index covers the records before it.
    """
    target_uri = Folder(archives.sparkSession, folder).create().uri
    sources = archives.select("path").dropna().distinct()

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row in _rows(batches):
            yield [[value] for value in _normalise_file(row["path"], target_uri, level)]

    one_file_per_task = sources.repartitionByRange(max(1, sources.count()), "path")
    return map_batches(
        one_file_per_task,
        normalise_partition,
        "source string, path string, records bigint, damage string",
    )


def validate_archives(written: DataFrame, normalised: DataFrame) -> None:
    """Raise ``DamagedArchiveError`` unless ``normalise_archives`` read every ``write_archives`` record intact."""
    expected = written.select(
        F.col("path").alias("source"), F.col("records").alias("written")
    )
    files = expected.join(normalised, "source", "left").fillna(0, ["records"])
    if invalid := files.filter(
        F.isnotnull("damage") | (F.col("records") != F.col("written"))
    ).first():
        reason = f": {invalid.damage}" if invalid.damage else ""
        raise DamagedArchiveError(
            f"{invalid.source} gave {invalid.records} of {invalid.written} records{reason}"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``path``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``."""
    # With the default maxStringLen, a URL longer than 20 million characters would be read as null.
    entries = (
        spark.read.schema(_INDEX)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", maxStringLen=2**31 - 1)
        .json(folder)
    )
    path = F.concat(F.lit(f"{Folder(spark, folder).uri}/"), "file")
    return entries.select(path.alias("path"), *entries.columns[1:])


def _read_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, entries in groupby(_rows(batches), itemgetter("path")):
        with open_file(path) as file:
            for entry in entries:
                record = io.BytesIO(
                    zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_FRAMING
                    )
                )
                header = read_header(record)
                yield *map(header.fields.get, _RECORD_FIELDS), extract_payload(
                    header, record.read(header.block_bytes)
                )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows. Filter the index first to read only those byte ranges.

    Returns ``record_type``, ``record_id``, ``url``, ``refers_to_record``, ``stated_digest``, ``page_id`` and
    ``payload``. Large archives are split across tasks.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records = _read_gzip_members(batches)
        while columns := list(zip(*islice(records, _RECORDS_PER_BATCH), strict=True)):
            yield columns

    # Set the partition count explicitly, or AQE would coalesce partitions by index size rather than record size.
    num_partitions = shuffle_partitions(index.sparkSession)
    split_id = F.floor(F.col("offset") / _STRETCH_BYTES)
    splits = index.select("path", "offset", "length").repartition(
        num_partitions, "path", split_id
    )
    records = map_batches(
        splits.sortWithinPartitions("path", "offset"), read_partition, _RECORDS
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and digest of its full payload, taken from the response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the page id of
    a revisit's response. The size, digest and ``refers_to`` are null if that response isn't in ``records``.
    """
    payload_stats = [
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest("payload").alias("digest"),
    ]
    record_stats = materialize(
        records.select(
            "page_id", "record_type", "record_id", "refers_to_record", *payload_stats
        )
    )
    responses = record_stats.filter(F.col("record_type") == "response")
    targets = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "digest",
    ).dropDuplicates(["refers_to_record"])
    revisits = record_stats.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "refers_to_record"
    )
    resolved = HotKeys.of(revisits, ["refers_to_record"]).join(
        revisits, targets, "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
