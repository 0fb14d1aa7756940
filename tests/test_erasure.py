"""Tests for post erasure: table scans, retained rows and the audit report.

All records, including the malformed ones, are synthetic.
"""

from functools import partial

import pytest
from pyspark.sql import functions as F

from corkboard.jobs import erasure
from corkboard.operators import decoding, joins
from corkboard.sources.releases import ReleaseStore
from tests.support import assert_same_rows, table

GEO_SCHEMA = "ind bigint, country string"
GEO_ROWS = (
    [(1, "Ys")] * 40 + [(None, None)] * 2 + [(ind, None) for ind in range(2, 300)] * 2
)
JSON_LINES = [
    ('{"ind": 1}',),
    ('{"index": "2"}',),
    ('{"index": "2"}',),
    ('{"ind": 1',),
    ("",),
    (None,),
]


def create_ids_df(spark, ids):
    return table(spark, [(ind,) for ind in ids], "ind bigint")


def test_audit_does_not_rescan_source_table(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    geo_df = (
        spark.sparkContext.parallelize(GEO_ROWS, 2)
        .map(lambda row: rows_read.add(1) or row)
        .toDF(GEO_SCHEMA)
    )
    audit_df = erasure.erase_posts(
        create_ids_df(spark, [1]), {"places": geo_df}, str(tmp_path)
    )
    assert audit_df.count() == 300
    assert rows_read.value == 2 * len(GEO_ROWS)


@pytest.mark.parametrize(
    "ids", [[], [1, 1, None, *range(100, 130), 1000]], ids=["no ids", "odd ids"]
)
def test_retains_null_duplicate_and_false_positive_rows(
    spark, tmp_path, monkeypatch, ids
):
    # A one-word bitmap filter produces many false positives, and the low threshold makes post 1 a hot key.
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    monkeypatch.setattr(
        joins.HotKeys, "of", partial(joins.HotKeys.of, rows_per_task=10)
    )
    geo_df = table(spark, GEO_ROWS, GEO_SCHEMA)
    lines_df = table(spark, JSON_LINES, "line string")
    tables = {
        "places": geo_df,
        "nothing": table(spark, [], GEO_SCHEMA),
        "lines": lines_df,
    }
    audit_df = erasure.erase_posts(create_ids_df(spark, ids), tables, str(tmp_path))

    erased_ids = set(ids) - {None}
    released_tables = ReleaseStore(spark, str(tmp_path)).read()
    assert {name: df.dtypes for name, df in released_tables.items()} == {
        name: df.dtypes for name, df in tables.items()
    }
    assert_same_rows(
        released_tables["places"], [row for row in GEO_ROWS if row[0] not in erased_ids]
    )
    assert_same_rows(
        released_tables["lines"], JSON_LINES[1:] if erased_ids else JSON_LINES
    )
    assert released_tables["nothing"].isEmpty()
    input_counts = [
        ("lines", 1, 1),
        ("lines", 2, 2),
        ("lines", None, 3),
        ("places", 1, 40),
    ]
    input_counts += [("places", ind, 2) for ind in (None, *range(2, 300))]
    assert_same_rows(
        audit_df,
        [
            (name, ind, count, 0 if ind in erased_ids else count)
            for name, ind, count in input_counts
        ],
    )


def test_audit_reports_rows_dropped_or_duplicated_in_release(
    spark, tmp_path, monkeypatch
):
    original_publish = ReleaseStore.publish

    def publish_corrupted(store, tables):
        filtered_df = tables["places"].filter("ind = 3")
        original_publish(store, {"places": filtered_df.union(filtered_df)})

    monkeypatch.setattr(ReleaseStore, "publish", publish_corrupted)
    geo_df = table(spark, [(1, "Ys"), (2, "Ys"), (3, "Ys")], GEO_SCHEMA)
    audit_df = erasure.erase_posts(
        create_ids_df(spark, [1]), {"places": geo_df}, str(tmp_path)
    )
    assert_same_rows(
        audit_df, [("places", 1, 1, 0), ("places", 2, 1, 0), ("places", 3, 1, 2)]
    )


def test_only_lines_with_possibly_quoted_ids_are_parsed_twice(spark, monkeypatch):
    original_with_record = decoding._with_record
    parsed_lines = []

    def spy_with_record(df, text, fields):
        parsed_lines.extend(df.select(text.alias("text")).dropna().collect())
        return original_with_record(df, text, fields)

    monkeypatch.setattr(decoding, "_with_record", spy_with_record)
    plain_lines = [
        ('{"ind": 1}',),
        ('{"index": 1, "ind": "2"}',),
        (r'{"index": 1, "title": "\u00e9"}',),
        ("{}",),
    ]
    quoted_id_lines = [('{"ind": "1"}',), ('{"index": "1", "ind": 2}',)]
    decoding.with_declared_id(
        table(spark, plain_lines + quoted_id_lines, "line string"), F.col("line")
    )
    assert_same_rows(parsed_lines, plain_lines + 2 * quoted_id_lines)


def test_with_declared_id_handles_edge_cases(spark):
    cases = [
        (r'{"\u0069ndex": "5", "ind": 6}', 5),
        (r'{"in\u0064": "5"}', 5),
        ('{"index" : "5", "ind": 6}', 5),
        ('{"index": null, "ind": "6"}', 6),
        ('{"index": "-5", "ind": -6}', -6),
        ('{"index": 9223372036854775808, "ind": 6}', 6),
        ('{"title": "index", "ind": 6}', 6),
        ('{"ind": 6, "ind": "7"}', 6),
        ('{"ind": "6"} junk', None),
        ('[{"ind": "6"}]', None),
        ("", None),
        (None, None),
    ] * 2
    lines_df = table(spark, [row[:1] for row in cases], "line string")
    assert_same_rows(decoding.with_declared_id(lines_df, F.col("line")), cases)
