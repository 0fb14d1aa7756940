"""Tests for scheduled jobs, including reruns and failure recovery. Malformed lines are synthetic test data."""

from datetime import date

import pytest

from corkboard.analytics import reports
from corkboard.jobs import daily, incremental, merge, quarantine, refresh
from corkboard.operators.joins import split_by_key
from corkboard.records import GEO, PIN, USER
from corkboard.sources.dataset import Dataset
from corkboard.sources.scratch import materialize
from corkboard.sources.tables import AppendTable, SnapshotTable
from corkboard.sources.topics import land_lines
from tests.support import (
    assert_same_rows,
    create_cleaned_df,
    get_executed_plan,
    create_topic_lines_df,
    collect_rows,
)

SAMPLE_PIN = {"index": 1, "category": "soups", "follower_count": "5k"}
SAMPLE_GEO = {"ind": 1, "country": "Ys", "timestamp": "2020-05-01"}


def day(offset: int) -> date:
    return date(2025, 1, 20 + offset)


def test_failed_daily_run_preserves_previous_reports_and_retry_replaces_them(
    spark, tmp_path, monkeypatch
):
    topics_dir = str(tmp_path / "topics")
    output_dir = str(tmp_path / "reports")
    land_lines(
        create_topic_lines_df(
            spark, [(0, PIN.topic, SAMPLE_PIN), (0, USER.topic, {"ind": 1, "age": 20})]
        ),
        topics_dir,
    )
    daily.run_daily_reports(spark, topics_dir, output_dir)

    land_lines(create_topic_lines_df(spark, [(1, GEO.topic, SAMPLE_GEO)]), topics_dir)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost a disk"):
        failing_predicate = "raise_error('lost a disk') IS NULL"
        patch.setattr(
            reports,
            "users_joined_by_year",
            lambda users, years: spark.range(1).filter(failing_predicate),
        )
        daily.run_daily_reports(spark, topics_dir, output_dir)
    assert collect_rows(
        daily.read_daily_reports(spark, output_dir)["category_by_country"]
    ) == [(None, "soups", 1)]

    daily.run_daily_reports(spark, topics_dir, output_dir)
    stored_reports = daily.read_daily_reports(spark, output_dir)
    assert len(stored_reports) == 8
    assert collect_rows(stored_reports["category_by_country"]) == [("Ys", "soups", 1)]
    assert stored_reports["median_followers_by_age_group"].first().asDict() == {
        "age_group": "18-24",
        "median_follower_count": 5000.0,
    }


def test_incremental_load_reads_only_new_files_and_backfills_missed_days(
    spark, tmp_path
):
    root = str(tmp_path)

    def land_and_load(*lines):
        land_lines(create_topic_lines_df(spark, lines), root, by_day=True)
        return incremental.load_new_files(
            spark, root, f"{root}/tables", f"{root}/checkpoint"
        )

    initial_files = set(
        land_and_load((0, PIN.topic, SAMPLE_PIN), (0, PIN.topic, "cut off {"))[
            PIN
        ].inputFiles()
    )
    land_and_load(
        (1, PIN.topic, SAMPLE_PIN),
        (3, PIN.topic, {"index": 2}),
        (3, GEO.topic, SAMPLE_GEO),
    )
    tables = land_and_load()

    assert initial_files < set(tables[PIN].inputFiles())
    expected = [
        (day(0), "pin", 2, 1, 2),
        (day(1), "pin", 1, 0, 3),
        (day(3), "pin", 1, 1, 4),
        (day(3), "geo", 1, 1, 1),
    ]
    assert_same_rows(incremental.summarize_loads(tables), expected)


def test_late_arriving_geo_record_updates_only_later_reports_after_failed_run(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    lines_df = create_topic_lines_df(
        spark,
        [
            (0, PIN.topic, SAMPLE_PIN),
            (2, GEO.topic, SAMPLE_GEO),
            (3, PIN.topic, SAMPLE_PIN),
        ],
    )
    refresh.refresh_reports(lines_df, output_dir, through=day(0))
    initial_files = set(refresh.read_reports(spark, output_dir).inputFiles())

    original_append = AppendTable.append

    def fail_on_reports(table, df, label):
        if "as_of" in df.columns:
            raise OSError("lost a disk")
        original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", fail_on_reports)
        refresh.refresh_reports(lines_df, output_dir, through=day(2))
    for _ in range(2):
        refresh.refresh_reports(lines_df, output_dir, through=day(3))

    reports_df = refresh.read_reports(spark, output_dir)
    assert initial_files < set(reports_df.inputFiles())
    assert_same_rows(
        reports_df,
        [
            (day(0), None, "soups", 1),
            (day(2), "Ys", "soups", 1),
            (day(3), "Ys", "soups", 2),
        ],
    )


def test_merge_upserts_entire_latest_record_and_is_idempotent(spark, tmp_path):
    pins_table = SnapshotTable(spark, tmp_path)
    pins_table.replace(
        create_cleaned_df(
            spark, PIN, [{"index": ind, "title": "old"} for ind in (1, 2, 3)]
        )
    )
    changes = [
        {"index": 1, "title": "draft"},
        {"index": 1},
        {"index": 2, "title": "old"},
        {"index": 4},
        {},
    ]
    lines_df = create_topic_lines_df(
        spark, [(0, PIN.topic, change) for change in changes]
    )

    merge.merge_landed_pins(lines_df, str(tmp_path))
    merged_df = pins_table.read()
    expected = [
        (1, None, "updated"),
        (2, "old", "unchanged"),
        (3, "old", "kept"),
        (4, None, "inserted"),
    ]
    assert_same_rows(merged_df.select("ind", "title", "action"), expected)

    merge.merge_landed_pins(lines_df, str(tmp_path))
    assert_same_rows(pins_table.read().drop("action"), merged_df.drop("action"))


def test_merge_does_not_shuffle_unaffected_rows(spark):
    records_df = spark.range(50_000).toDF("ind")
    changed_keys_df = spark.range(0, 50_000, 100).toDF("ind")
    affected_df, unaffected_df = split_by_key(records_df, "ind", changed_keys_df)
    assert (
        changed_keys_df.subtract(affected_df).isEmpty()
        and affected_df.count() == 50_000 - unaffected_df.count() < 510
    )
    assert "Exchange hashpartitioning(ind" not in get_executed_plan(unaffected_df)


def test_reports_accept_custom_year_ranges_with_predicate_pushdown(spark):
    year_end_geo = SAMPLE_GEO | {"timestamp": "2024-12-31T23:59:59"}
    records = {
        PIN: SAMPLE_PIN,
        GEO: year_end_geo,
        USER: {"ind": 1, "date_joined": "2022-01-01"},
    }
    input_dfs = (
        materialize(create_cleaned_df(spark, kind, [record]))
        for kind, record in records.items()
    )
    reports_by_name = daily.build_standard_reports(
        *input_dfs, post_years=(2023, 2024), join_years=(2022, 2022)
    )
    assert collect_rows(reports_by_name["category_by_year"]) == [(2024, "soups", 1)]
    assert collect_rows(reports_by_name["median_followers_by_join_year"]) == [
        (2022, 5000.0)
    ]
    assert collect_rows(reports_by_name["users_joined_by_year"]) == [(2022, 1)]
    assert "GreaterThanOrEqual(date_joined" in get_executed_plan(
        reports_by_name["users_joined_by_year"]
    )


def test_every_line_is_either_accepted_or_quarantined(spark, datasets, tmp_path):
    lines_df = Dataset(spark, datasets["odd"]).topic_lines()
    accepted_df, quarantined_df = quarantine.quarantine_lines(lines_df, str(tmp_path))
    assert accepted_df.count() and quarantined_df.count()
    assert_same_rows(accepted_df.unionByName(quarantined_df.drop("reason")), lines_df)
