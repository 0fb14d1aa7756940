"""Tests for the standard reports: duplicate handling, sort order and physical plans."""

import re

import pytest

from corkboard.analytics import reports
from corkboard.analytics.pairs import pin_geo_pairs, pin_user_pairs
from corkboard.plans import discover_queries
from corkboard.records import GEO, PIN, USER
from tests.support import (
    assert_same_rows,
    create_cleaned_df,
    get_executed_plan,
    collect_rows,
    settings,
)


def test_duplicate_join_keys_multiply_counts_and_unmatched_pins_count_once(spark):
    pins_df = create_cleaned_df(
        spark, PIN, [{"index": ind, "category": "soups"} for ind in (1, 1, 2, None)]
    )
    geo_df = create_cleaned_df(
        spark, GEO, [{"ind": ind, "country": "Ys"} for ind in (1, 1, 1, 3, None)]
    )
    report_df = reports.category_by_country(
        pin_geo_pairs(pins_df, geo_df, "category", "country")
    )
    assert collect_rows(report_df) == [("Ys", "soups", 6), (None, "soups", 2)]


def test_follower_sums_do_not_overflow_int32_and_stay_null_unless_filled(spark):
    follower_counts = [
        ("Ana", "2147M"),
        ("Ana", "2147M"),
        ("Ana", "n/a"),
        ("Bo", "n/a"),
    ]
    pins_df = create_cleaned_df(
        spark,
        PIN,
        [
            {"index": 1, "poster_name": name, "follower_count": raw_count}
            for name, raw_count in follower_counts
        ],
    )
    pairs_df = pin_geo_pairs(
        pins_df,
        create_cleaned_df(spark, GEO, [{"ind": 1}] * 2),
        "poster_name",
        "follower_count",
        "country",
    )
    assert collect_rows(reports.followers_by_poster(pairs_df)) == [
        (None, "Ana", 8_588_000_000),
        (None, "Bo", None),
    ]
    assert collect_rows(reports.followers_by_poster(pairs_df, missing_count=0))[1] == (
        None,
        "Bo",
        0,
    )


def test_year_range_is_configurable(spark):
    pins_df = create_cleaned_df(
        spark, PIN, [{"index": ind, "follower_count": f"{ind}k"} for ind in (1, 2, 3)]
    )
    join_dates = {1: "1999-01-01", 2: "1999-12-31", 3: "2016-01-01"}
    users_df = create_cleaned_df(
        spark,
        USER,
        [
            {"ind": ind, "date_joined": join_date}
            for ind, join_date in join_dates.items()
        ],
    )
    pairs_df = pin_user_pairs(pins_df, users_df, "follower_count", "join_year")
    assert_same_rows(
        reports.median_followers_by_join_year(pairs_df, years=(1990, 1999)),
        [(1999, 1500.0)],
    )
    assert_same_rows(
        reports.users_joined_by_year(users_df, years=(1999, 2016)),
        [(1999, 2), (2016, 1)],
    )


@pytest.mark.parametrize(
    "name, order, descending",
    [
        ("category_by_country", ["country", "category_count"], True),
        ("category_by_year", ["post_year", "category_count"], True),
        ("category_by_age_group", ["age_group", "category_count"], True),
        ("followers_by_poster", ["follower_count"], True),
        ("followers_by_poster_filled", ["follower_count"], True),
        ("median_followers_by_age_group", ["age_group"], False),
        ("users_joined_by_year", ["date_joined"], False),
    ],
)
def test_reports_are_sorted_with_nulls_lowest(spark, datasets, name, order, descending):
    rows = discover_queries()[name](spark, datasets["odd"]).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize(
    "name, scans",
    [
        ("category_by_country", {"index category", "ind country"}),
        ("followers_by_poster", {"index poster_name follower_count", "ind country"}),
        ("median_followers_by_age_group", {"index follower_count", "ind age"}),
        ("users_joined_by_year", {"date_joined"}),
    ],
)
def test_reports_scan_each_table_once_with_column_pruning_and_no_forced_broadcast(
    spark, datasets, name, scans
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(discover_queries()[name](spark, datasets["odd"]))
    read_schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert sorted(
        " ".join(re.findall(r"(\w+):", schema)) for schema in read_schemas
    ) == sorted(scans)
    assert "Broadcast" not in plan
