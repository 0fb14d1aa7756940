"""Fuzz tests that compare the parsers with plain Python references on thousands of synthetic, corrupted inputs."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from corkboard.functions.followers import literal_follower_count
from corkboard.functions.times import to_microseconds, parse_iso_time
from corkboard.operators.decoding import parse_records, validate_lines, with_json_fields
from corkboard.records import USER
from tests.support import assert_same_rows, create_topic_lines_df, table

RECORDS = [
    '{"ind": 12, "first_name": "A\\"n\\u00e9 {a}", "extra": [1, {"ind": "b"}], "age": 30, "last_name": null}',
    '{"age":"3,0","note":"x\\n","last_name":"Lind","ind":-9223372036854775808}',
]


def generate_corrupted_texts(
    texts: list[str], alphabet: str, count: int = 6000
) -> list[str]:
    """Return every prefix of ``texts``, plus copies with up to two characters inserted, deleted or replaced."""
    rng = random.Random(8)
    results = {text[:length] for text in texts for length in range(len(text) + 1)}
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        results.add(text)
    return sorted(results)


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


PARSED_OBJECTS = {
    text: parse_json_object(text)
    for text in generate_corrupted_texts(RECORDS, '{}[]",:\\ \t0-.ex')
}


def get_integer_field(record: dict | None, name: str, bits: int) -> int | None:
    value = (record or {}).get(name)
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def test_integer_fields_are_parsed_only_from_well_formed_records(spark):
    lines_df = table(
        spark, [(text, text) for text in PARSED_OBJECTS], "text string, line string"
    )
    expected = [
        (
            text,
            get_integer_field(record, "ind", 64),
            get_integer_field(record, "age", 32),
        )
        for text, record in PARSED_OBJECTS.items()
    ]
    assert_same_rows(
        parse_records(lines_df, "line", USER).select("text", "ind", "age"), expected
    )


def test_non_blank_lines_are_malformed_iff_not_json_objects(spark):
    validated_df = validate_lines(
        create_topic_lines_df(spark, [(0, USER.topic, text) for text in PARSED_OBJECTS])
    )
    expected = [
        (text,)
        for text, record in PARSED_OBJECTS.items()
        if record is None and text.strip()
    ]
    assert_same_rows(
        validated_df.filter("reason = 'malformed'").select("line"), expected
    )


def test_with_json_fields_extracts_all_keys_from_well_formed_records_only(spark):
    parsed_df = with_json_fields(
        table(spark, [(text,) for text in PARSED_OBJECTS], "text string"), F.col("text")
    )
    expected = [
        (text, name) for text, record in PARSED_OBJECTS.items() for name in record or {}
    ]
    assert_same_rows(
        parsed_df.select("text", F.explode(F.map_keys("fields"))), expected
    )


def test_literal_follower_count_matches_python_reference(spark):
    def parse_count(text: str) -> int | None:
        number = text.replace("k", "000").replace("M", "000000").strip(" \t\n")
        if (
            re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", number)
            and -(2**31) <= int(Decimal(number)) < 2**31
        ):
            return int(Decimal(number))
        return None

    texts = generate_corrupted_texts(
        ["12", "1.5k", "-2147M", "2147483647"], "kKM.,+-e \t\n089٣"
    )
    input_df = table(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        input_df.select("text", literal_follower_count(F.col("text"))),
        [(t, parse_count(t)) for t in texts],
    )


def test_parse_iso_time_matches_python_reference(spark):
    def parse_epoch_micros(text: str) -> int | None:
        text = text.strip(" ")
        offset_pattern = r"Z|[+-]((0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?)"
        if not re.fullmatch(
            rf"\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?({offset_pattern})?)?", text
        ):
            return None
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError:
            return None
        return to_microseconds(
            parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
        )

    texts = generate_corrupted_texts(
        [
            "2024-02-29T23:59:59",
            "1969-12-31 23:59:59.1234567+05:30",
            "2021-10-03T02:30:00Z",
        ],
        "01369-:.TZ ",
    )
    input_df = table(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        input_df.select("text", F.unix_micros(parse_iso_time(F.col("text")))),
        [(t, parse_epoch_micros(t)) for t in texts],
    )
