"""Tests for parsing and validating JSON records. All malformed records are synthetic."""

import pytest

from corkboard.analytics.repairs import recover_dead_letters
from corkboard.operators.decoding import (
    decode_stream,
    parse_lines,
    parse_records,
    validate_lines,
    validate_stream,
)
from corkboard.records import GEO, PIN, STREAM_RECORD_SCHEMA, USER
from corkboard.streaming.ingest import dead_letters
from tests.support import create_topic_lines_df, collect_rows, table

MALFORMED_PAYLOADS = [
    b"not json",
    b'{"ind": 1, "age": 30',
    b'{"ind": 1, "first_name": "An',
    b'{"ind": 1} trailing',
    b'{"ind": 1}, {"ind": 2}',
    b'{"ind": 1}]',
    b'[{"ind": 1}]',
    b"{'ind': 1}",
    b'{"ind": 1, "age": NaN}',
    b'{"ind": 1, "first_name": "a\\qb"}',
    b'{"first_name": "a\\q, "ind": 1}',
    b'{"first_name": "a\t, "ind": 1}',
    b'{"ind": 1, "first_name": "\xff"}',
    b"null",
    b"7",
    b" ",
]


def stream(spark, records):
    return table(
        spark,
        [(i, key, payload, None) for i, (key, payload) in enumerate(records)],
        STREAM_RECORD_SCHEMA,
    )


@pytest.mark.parametrize(
    "value", ['"12"', "27.5", "true", "3000000000", '""', "[1, 2]", '{"ind": 9}']
)
def test_type_mismatch_does_not_affect_other_fields(spark, value):
    line = f'{{"first_name": "Ana", "age": {value}, "ind": 1}}'
    parsed_df = parse_records(table(spark, [(line,)], "line string"), "line", USER)
    assert collect_rows(parsed_df) == [(1, "Ana", None, None, None)]


def test_field_names_match_exactly_and_scalars_are_cast_to_string(spark):
    line = '{"IND": 1, "extra": {"ind": 2}, "first_name": 250, "last_name": false, "date_joined": "\\u00e9\\n"}'
    parsed_df = parse_records(table(spark, [(line,)], "line string"), "line", USER)
    assert collect_rows(parsed_df) == [(None, "250", "false", None, "é\n")]


def test_malformed_and_empty_payloads_decode_to_all_null_rows(spark):
    payloads = [*MALFORMED_PAYLOADS, b"", None]
    decoded_df = decode_stream(
        stream(spark, [(USER.route, payload) for payload in payloads]), USER
    )
    assert collect_rows(decoded_df) == [(None,) * 4] * len(payloads)


def test_parse_lines_skips_blank_lines(spark):
    lines_df = table(spark, [("",), (" \t\r",), ("{}",)], "line string")
    assert collect_rows(parse_lines(lines_df, GEO)) == [(None,) * 5]


def test_filter_does_not_reparse_json(spark, datasets):
    records_df = spark.read.parquet(f"{datasets['odd']}/stream_records.parquet")
    filtered_df = decode_stream(records_df, PIN).filter(
        "ind > 0 AND category IS NOT NULL"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_validate_stream_reports_first_matching_reason(spark):
    cases = {
        ("DF_PIN", None): "unknown_route",
        (PIN.route, None): "empty",
        (PIN.route, b""): "empty",
        **{(USER.route, payload): "malformed" for payload in MALFORMED_PAYLOADS},
        (PIN.route, b'{"ind": 1}'): "no_id",
        (GEO.route, b'{"ind": "1"}'): "no_id",
        (GEO.route, b'{"ind": 9223372036854775808}'): "no_id",
        (GEO.route, b'{"ind": -1, "latitude": "north"}'): None,
    }
    assert collect_rows(validate_stream(stream(spark, cases)), "reason") == [
        (reason,) for reason in cases.values()
    ]


def test_validate_lines_reports_first_matching_reason(spark):
    cases = {
        ("posts.audit", ""): "unread",
        (PIN.topic, "  "): "blank",
        (PIN.topic, '{"index": 1'): "malformed",
        (PIN.topic, "{}"): "no_id",
        (PIN.topic, '{"index": 1}'): None,
    }
    lines_df = create_topic_lines_df(spark, [(0, *case) for case in cases])
    assert collect_rows(validate_lines(lines_df), "reason") == [
        (reason,) for reason in cases.values()
    ]


def test_recovery_fixes_routes_and_ids_without_altering_text_fields(spark):
    records = [
        ("DF_PIN ", b'{"index": "12", "title": "\\"index\\": \\"5\\""}'),
        (PIN.route, b'{"index": "twelve"}'),
        ("other", b'{"index": 13}'),
        (PIN.route, b'{"index": 14}'),
    ]
    recovered_df = recover_dead_letters(dead_letters(stream(spark, records)))
    assert collect_rows(decode_stream(recovered_df, PIN), "ind", "title") == [
        (12, '"index": "5"')
    ]
    assert collect_rows(recovered_df, "reason") == [("unknown_route",)]
