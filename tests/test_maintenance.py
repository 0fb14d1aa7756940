"""Tests for compaction, erasure, resending and entity resolution. Malformed lines and names are synthetic test data."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from corkboard.cli import main
from corkboard.jobs import compaction, publish
from corkboard.plans import landing, posters, publishing
from corkboard.plans.common_sql import build_query
from corkboard.records import GEO, KINDS, PIN
from corkboard.session import RECOMMENDED_SETTINGS
from corkboard.sources.dataset import Dataset
from corkboard.sources.releases import ReleaseStore
from corkboard.sources.stream import read_records
from corkboard.sources.topics import land_lines, read_all_lines, read_topic
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_topic_lines_df,
    collect_rows,
    settings,
    fetch_sql_rows,
    write_dataset,
)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_compaction_preserves_lines_and_writes_one_file_per_partition_per_day(
    spark, datasets, dataset
):
    lines = collect_rows(landing.compact_topic_files(spark, datasets[dataset]))
    expected = fetch_sql_rows(
        build_query("SELECT topic, partition_no, landed_at::DATE, line FROM lines"),
        datasets[dataset],
    )
    assert_same_rows([line[:4] for line in lines], expected)
    files = {(*line[:3], line[4]) for line in lines}
    assert (
        len(files)
        == len({file[:3] for file in files})
        == len({file[3] for file in files})
    )


def test_compaction_respects_target_file_size_with_identical_lines(spark, tmp_path):
    edge_case_lines = [(0, topic, "") for topic in ("", "_hidden", "..", "a/b c+d%20")]
    land_lines(
        create_topic_lines_df(
            spark, [(0, GEO.topic, {"ind": 123})] * 500 + edge_case_lines
        ),
        str(tmp_path),
        by_day=True,
    )
    compacted_path = compaction.compact_topics(
        spark, str(tmp_path), f"{tmp_path}/compacted", target_bytes=1000
    )
    recompacted_path = compaction.compact_topics(
        spark, compacted_path, f"{tmp_path}/compacted", target_bytes=1000
    )

    lines_df = read_all_lines(spark, recompacted_path)
    assert_same_rows(
        lines_df.filter("line = ''").select("topic"),
        [(topic,) for _, topic, _ in edge_case_lines],
    )
    file_sizes = Counter(
        file
        for file, line in collect_rows(lines_df, "file_name", "line")
        for _ in f"{line}\n"
        if line
    )
    assert len(file_sizes) == 7 and max(file_sizes.values()) < 1013
    assert (
        collect_rows(read_topic(spark, recompacted_path, GEO), "ind") == [(123,)] * 500
    )


def test_erasure_matches_lines_by_parsed_id(spark, tmp_path):
    erased_lines = [{"ind": 7}, {"index": "007"}, {"index": "seven", "ind": "7"}]
    retained_lines = [
        {"index": 8, "ind": 7},
        {"ind": 7.0},
        {"ind": "+7"},
        {"post": {"ind": 7}},
        '{"ind": 7',
        "",
    ]
    create_topic_lines_df(
        spark, [(0, "any", line) for line in [*erased_lines, *retained_lines]]
    ).write.parquet(f"{tmp_path}/lines")
    spark.range(7, 8).toDF("ind").write.parquet(f"{tmp_path}/ids")
    command = "erase --ids {0}/ids --table lines={0}/lines --output {0}/erased --account {0}/account"
    with settings(spark, RECOMMENDED_SETTINGS):
        main(command.format(tmp_path).split())

    remaining_df = ReleaseStore(spark, f"{tmp_path}/erased").read()["lines"]
    assert_same_rows(
        remaining_df,
        spark.read.parquet(f"{tmp_path}/lines").filter(
            f"line_offset > {len(erased_lines)}"
        ),
    )
    expected_audit_rows = [
        ("lines", 7, 3, 0),
        ("lines", 8, 1, 1),
        ("lines", None, 5, 5),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/account"), expected_audit_rows)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_missing_records_are_appended_to_stream_in_order(spark, datasets, dataset):
    missing_sql = """SELECT ind, kind FROM (SELECT "index" AS ind, 'pin' AS kind, 0 AS turn FROM source_pins
        UNION ALL SELECT ind, 'geo', 1 FROM source_geo UNION ALL SELECT ind, 'user', 2 FROM source_users)
        ANTI JOIN streamed_ids USING (ind, kind) ORDER BY ind, turn"""
    stream_end_sql = build_query(
        "SELECT max(sequence_number), max(arrived_at) FROM arrivals"
    )
    ((last_seq_no, last_arrival),) = fetch_sql_rows(stream_end_sql, datasets[dataset])
    expected = enumerate(
        fetch_sql_rows(build_query(missing_sql), datasets[dataset]), last_seq_no + 1
    )
    resent_df = publishing.resend_missing_records(spark, datasets[dataset])
    actual = collect_rows(
        resent_df, "sequence_number", "partition_key", "arrived_at", "ind"
    )
    assert_same_rows(
        actual,
        [(seq_no, f"df_{kind}", last_arrival, ind) for seq_no, (ind, kind) in expected],
    )


def test_resend_is_idempotent_across_retries_and_later_runs(spark, datasets, tmp_path):
    sources = Dataset(spark, datasets["odd"]).sources()
    empty_stream_df = Dataset(spark, datasets["empty"]).stream_records()
    for get_stream in (
        lambda: empty_stream_df,
        lambda: empty_stream_df,
        lambda: read_records(spark, str(tmp_path)),
    ):
        publish.resend_missing(sources, get_stream(), f"{tmp_path}/resent")
    sent_rows = read_records(spark, str(tmp_path)).orderBy("sequence_number").collect()
    assert [row.sequence_number for row in sent_rows] == list(
        range(1, sum(sources[kind].count() for kind in KINDS) + 1)
    )
    assert sent_rows[0].arrived_at == datetime(2025, 1, 17)
    assert all(
        list(json.loads(row.data)) == PIN.schema.names
        for row in sent_rows
        if row.partition_key == PIN.route
    )


def test_entity_resolution_transitively_links_users_matching_on_two_attributes(
    spark, tmp_path
):
    users = [
        (1, "Ada", "Ash", 30, "2020-01-01"),
        (2, " ADA", "ash ", 30, "2020-01-01T02:00:00+02:00"),
        (3, "Ada", "Ash", 30, "2019-05-05"),
        (3, "Ada", "Ash", 30, "2019-05-05"),
        (4, "User Info Error", "Ash", 30, "2019-05-05"),
        (5, "Ada", "Ash", 30, "unknown"),
        (6, "Ada", "Ash", 30, None),
        (None, "Ada", "Ash", 30, "2020-01-01"),
    ]
    pins = [
        {"index": ind, "poster_name": name}
        for ind, name in enumerate(["ada", "Ada ", "ada", "", ""], 2)
    ]
    people_df = posters.resolve_people(
        spark, write_dataset(tmp_path, raw_users=users, raw_pins=pins)
    )
    linked_rows = [(ind, 1, 4, datetime(2019, 5, 5)) for ind in range(1, 5)]
    assert_same_rows(people_df, [*linked_rows, (5, 5, 1, None), (6, 6, 1, None)])


def test_entity_resolution_matches_brute_force_on_sample_data(spark, datasets):
    def normalize(text):
        return (
            None
            if text in (None, "User Info Error")
            else text.strip(" ").lower() or None
        )

    user_pins_sql = "SELECT ind, first_name, last_name, date_joined, poster_name FROM users LEFT JOIN pins USING (ind)"
    ids_by_match_key = defaultdict(list)
    for ind, first, last, date_joined, poster in fetch_sql_rows(
        build_query(f"{user_pins_sql} WHERE ind IS NOT NULL"), datasets["sf0.01"]
    ):
        attributes = [
            normalize(first)
            and normalize(last)
            and (normalize(first), normalize(last)),
            date_joined,
            normalize(poster),
        ]
        for match_key in [ind, *combinations(filter(None, attributes), 2)]:
            ids_by_match_key[match_key].append(ind)
    expected = [
        (ind, min(group), len(group))
        for group in brute_force.components(ids_by_match_key.values())
        for ind in group
    ]
    assert_same_rows(
        posters.resolve_people(spark, datasets["sf0.01"]).drop("date_joined"), expected
    )
