"""Tests that skew handling, which spreads a hot key over several tasks, does not change results.

Thresholds are lowered where needed to trigger it on small inputs.
"""

import pytest

from corkboard.analytics import places, posts, tags
from corkboard.plans import discover_queries, places_sql, tags_sql
from corkboard.records import GEO, PIN
from corkboard.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_cleaned_df,
    collect_rows,
    get_reference_sql,
)


@pytest.mark.parametrize(
    "name",
    [
        "followers_by_poster",
        "distinct_post_cube",
        "poster_profiles",
        "join_cohort_activity",
        "reposted_images",
    ],
)
def test_post_id_joins_match_sql_with_many_hot_keys(spark, datasets, monkeypatch, name):
    monkeypatch.setattr(posts, "VERSIONS_PER_TASK", 3)
    query = discover_queries()[name]
    result_df = query(spark, datasets["odd"])
    assert "_parts" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_matches_sql(result_df, get_reference_sql(query), datasets["odd"])


def test_tag_pairs_match_sql_with_skew_handling_forced(spark, datasets):
    pairs_df = tags.tag_pairs(Dataset(spark, datasets["odd"]).pins(), tags_per_task=2)
    assert_matches_sql(pairs_df, tags_sql.TAG_PAIRS, datasets["odd"])


def test_tag_pairs_avoid_pair_explosion_for_huge_tag_lists(spark):
    tag_names = [f"t{i}" for i in range(30_000)]
    tag_lists = [tag_names, tag_names, *([name] for name in tag_names), ["t1", "t2"]]
    pins_df = create_cleaned_df(
        spark,
        PIN,
        [
            {"index": ind, "tag_list": ",".join(tag_list)}
            for ind, tag_list in enumerate(tag_lists)
        ],
    )
    assert collect_rows(tags.tag_pairs(pins_df), "tag_a", "tag_b", "posts") == [
        ("t1", "t2", 3)
    ]


def test_nearby_posts_match_sql_with_skew_handling_forced(spark, datasets):
    pairs_df = places.find_nearby_posts(
        Dataset(spark, datasets["odd"]).geo(), points_per_task=1
    )
    assert pairs_df.count()
    assert_matches_sql(pairs_df, places_sql.NEARBY_POSTS, datasets["odd"])


def test_nearby_posts_avoid_self_comparison_for_frequently_resent_post(spark):
    def make_geo_record(ind, seconds):
        return {
            "ind": ind,
            "latitude": 1.0,
            "longitude": 2.0,
            "timestamp": at(seconds / 60).isoformat(),
        }

    other_records = [
        make_geo_record(2, -3600),
        make_geo_record(3, -3601),
        make_geo_record(4, 5000),
        make_geo_record(5, 103_600),
        make_geo_record(6, 103_601),
    ]
    geo_df = create_cleaned_df(
        spark,
        GEO,
        [*(make_geo_record(1, second) for second in range(100_001)), *other_records],
    )
    assert_same_rows(
        places.find_nearby_posts(geo_df),
        [(*pair, 0.0) for pair in ((1, 2), (1, 4), (1, 5), (2, 3), (5, 6))],
    )
