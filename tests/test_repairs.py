"""Dead-letter recovery fixes only the invalid parts of a record. All malformed records are synthetic."""

from corkboard.analytics.repairs import recover_dead_letters
from corkboard.operators.decoding import parse_lines
from corkboard.records import GEO, STREAM_RECORD_SCHEMA
from corkboard.streaming.ingest import dead_letters
from tests.support import assert_same_rows, at, collect_rows, table

# (route, payload, expected route and payload after recovery); None marks an unrecoverable record.
DEAD_LETTERS = [
    (
        "df_geo",
        '{"ind":"5","meta":{"index":"12"}}',
        ("df_geo", '{"ind":5,"meta":{"index":"12"}}'),
    ),
    ("DF_PIN", '{"index":5,"ind":"007"}', ("df_pin", '{"index":5,"ind":"007"}')),
    (
        "df_geo",
        '{"a":[{"ind":"1"},"}\\""],"ind" : "007"}',
        ("df_geo", '{"a":[{"ind":"1"},"}\\""],"ind" : 7}'),
    ),
    (
        " df_geo",
        '{"ind":3,"old":{"ind":"4"}}',
        ("df_geo", '{"ind":3,"old":{"ind":"4"}}'),
    ),
    ("df_geo", '{"old":{"ind":"4"}}', None),
    ("df_pin", '{"ind":"4"}', None),
]


def test_recovery_fixes_only_route_and_top_level_id_field_of_record_kind(spark):
    rows = [
        (sequence_number, route, payload.encode(), at(0))
        for sequence_number, (route, payload, _) in enumerate(DEAD_LETTERS)
    ]
    recovered_df = recover_dead_letters(
        dead_letters(table(spark, rows, STREAM_RECORD_SCHEMA))
    )
    actual = [
        (route, data.decode())
        for route, data in collect_rows(recovered_df, "partition_key", "data")
    ]
    assert_same_rows(actual, [expected for _, _, expected in DEAD_LETTERS if expected])


def test_parse_lines_rejects_injected_end_of_text_marker(spark):
    lines_df = table(
        spark, [('{"ind":6},{"__end_of_text":true}] junk',)], "line string"
    )
    assert collect_rows(parse_lines(lines_df, GEO), "ind") == [(None,)]
