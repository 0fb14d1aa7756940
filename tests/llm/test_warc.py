import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corkboard.llm import queries, warc
from corkboard.llm.corpus import Corpus
from corkboard.llm.warc_records import DamagedArchiveError
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic third-party records with an older WARC version, a folded header and a content block that looks like a record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 14\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3000000\r\n\r\n"
    + b"\xff" * 3_000_000
    + b"\r\n\r\n",
]


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = dict(
        sorted(
            (payload, page_id) for page_id, payload in payloads if page_id is not None
        )
    )
    for page_id, payload in payloads:
        is_response = (
            max_id_by_payload.get(payload) == page_id or len(payload) < min_bytes
        )
        type_and_original_id = (
            ("response", None)
            if is_response
            else ("revisit", max_id_by_payload[payload])
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_original_id


def round_trip(pages_df, output_dir, **options):
    warc.normalise_archives(
        warc.write_archives(pages_df, f"{output_dir}/whole files", **options),
        f"{output_dir}/members",
    )
    return warc.resolve_revisits(
        warc.read_records(
            warc.read_index(pages_df.sparkSession, f"{output_dir}/members")
        )
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [
        (page_id, "http://example.org/a b\r\nInjected: yes", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [
        (20, None, "one"),
        (20, None, "one"),
        (None, "", "one"),
        (None, None, "alone"),
        (3, "é", "\r\n\r\nx"),
    ]
    pages_df = (
        table(spark, pages, PAGE_SCHEMA)
        .withColumns({"digest": F.lit(1), "original": F.lit(2)})
        .repartition(3)
    )
    assert_same_rows(round_trip(pages_df, tmp_path), expected_records(pages))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "u", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    assert_same_rows(
        round_trip(table(spark, pages, PAGE_SCHEMA), tmp_path, min_revisit_bytes=4),
        expected_records(pages, 4),
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(table(spark, [], PAGE_SCHEMA), tmp_path).count() == 0


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "in/in members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "in/plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    for _ in range(2):
        report_df = warc.normalise_archives(
            archives_df.union(archives_df), str(tmp_path / "out")
        )
    assert collect_rows(report_df, "records", "damage") == [(3, None)] * 3

    index_df = warc.read_index(spark, str(tmp_path / "out"))
    byte_ranges = collect_rows(index_df, "path", "offset", "length")
    members = [
        Path(path.removeprefix("file:")).read_bytes()[offset : offset + length]
        for path, offset, length in byte_ranges
    ]
    assert sorted(map(gzip.decompress, members)) == sorted(THIRD_PARTY_RECORDS * 3)
    resources_df = warc.read_records(index_df.filter("record_type = 'resource'"))
    assert_same_rows(resources_df.select("payload"), [(b"\r\n\r\nWARC/1.0\r\n",)] * 3)


def test_reports_corrupt_archives_and_recovers_complete_records(spark, tmp_path):
    # Deliberately corrupted: one file is truncated and the other has trailing bytes that are not a valid record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))[:-500]
    )
    (tmp_path / "junk.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:2]) + b"junk")
    report_df = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
    )
    assert [(row.records, bool(row.damage)) for row in report_df.collect()] == [
        (2, True)
    ] * 2
    assert warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).count() == 4


def test_very_long_url_does_not_drop_records(spark, tmp_path):
    pages = [
        (1, "u", "one"),
        (2, "data:," + "a" * 21_000_000, "two"),
        (3, "u", "three"),
    ]
    assert_same_rows(
        round_trip(table(spark, pages, PAGE_SCHEMA).coalesce(1), tmp_path),
        expected_records(pages),
    )
    index_df = warc.read_index(spark, f"{tmp_path}/members")
    assert_same_rows(
        index_df.select(F.length("url")), [(len(url),) for _, url, _ in pages]
    )


# Deliberately corrupted archives: truncated mid-record, truncated at a record boundary, and with trailing garbage.
@pytest.mark.parametrize(
    "spoil",
    [
        lambda data: data[:-6],
        lambda data: data[: data.rindex(b"WARC/1.1")],
        lambda data: data + b"junk",
    ],
)
def test_round_trip_raises_on_corrupt_archive(spark, tmp_path, monkeypatch, spoil):
    original_write_archives = warc.write_archives

    def write_and_corrupt(pages_df, output_dir):
        archives_df = original_write_archives(pages_df, output_dir)
        archive_path = Path(archives_df.first().path.removeprefix("file:"))
        archive_path.write_bytes(
            gzip.compress(spoil(gzip.decompress(archive_path.read_bytes())))
        )
        return archives_df

    monkeypatch.setattr(warc, "write_archives", write_and_corrupt)
    table(spark, [(1, "u", "one"), (2, "u", "two")], PAGE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(DamagedArchiveError, match="records"):
        queries.warc_round_trip(spark, str(tmp_path))


def test_sample_pages_round_trip(spark, datasets):
    pages = collect_rows(Corpus(spark, datasets["sf0.01"]).pages())
    assert_same_rows(
        queries.warc_round_trip(spark, datasets["sf0.01"]), expected_records(pages)
    )
