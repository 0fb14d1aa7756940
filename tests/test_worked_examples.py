"""Check named queries against hand-computed results on a small synthetic dataset."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from corkboard.plans import discover_queries
from tests.support import NOON, assert_same_rows, at, write_dataset

PIN_FIELDS = (
    "index",
    "poster_name",
    "category",
    "follower_count",
    "is_image_or_video",
    "downloaded",
)
PINS = [
    (1, "Ann", "soups", "5k", "image", 1),
    (1, "Ann", "soups", "5k", "image", 1),
    (2, "Ann", "kites", "n/a", " VIDEO ", 0),
    (2, "Ann", "soups", "7", "slideshow", 1),
    (3, "Bo", "User Info Error", "-3", None, 0),
    (None, "Cy", "soups", " ", "image", 1),
]
GEO = [
    (1, "2020-03-05", 10.2, -0.5, "Ys"),
    (2, "2021-03-31T23:30:00-01:00", 10.3, -0.4, "Ys"),
    (2, "2021-03-09", 10.4, -0.3, None),
    (3, "unknown", 91.0, 0.0, "ys "),
]
USERS = [
    (1, "Ann", "Ash", 20, "2019-06-01"),
    (2, "Ann", "Ash", 20, "2019-06-01"),
    (3, "Bo", "Elm", 17, "2019-01-01"),
]

# (arrival time in minutes after noon, route, payload)
STREAM_RECORDS = [
    (0, "df_pin", {"index": 1, "tag_list": "Rye, kite,rye"}),
    (1, "df_pin", {"index": 1, "tag_list": "rye"}),
    (1, "df_geo", {"ind": 1}),
    (360, "df_pin", {"index": 9, "tag_list": "rye"}),
    (360, "df_pin", {"tag_list": "wool"}),
]
TOPIC_LINES = [
    ("posts.pin", {"index": 2, "category": "soups", "follower_count": "7"}),
    ("posts.user", {"age": 20}),
]

BURST_COUNTS_BY_DATE = {
    "2020-01-01": 5,
    "2020-01-02": 42,
    "2020-01-29": 5,
    "2020-01-31": 5,
    "2020-06-01": 4,
}

# Maps each query name to a filter predicate and the rows expected after filtering its result.
EXPECTED_RESULTS = {
    "distinct_post_cube": (
        "totalled IN (3, 6, 7)",
        [
            (3, "Ys", None, None, 2, 1),
            (3, None, None, None, 1, 1),
            (3, "ys ", None, None, 1, 1),
        ]
        + [
            (6, None, None, "soups", 2, 1),
            (6, None, None, "kites", 1, 1),
            (6, None, None, None, 1, 1),
        ]
        + [(7, None, None, None, 3, 2)],
    ),
    "poster_profiles": (
        "true",
        [
            (
                "Ann",
                2,
                5000,
                "soups",
                1,
                datetime(2020, 3, 5),
                datetime(2021, 4, 1, 0, 30),
            ),
            ("Bo", 1, -3, None, 1, None, None),
        ],
    ),
    "join_cohort_activity": ("true", [(2019, 1, 2, 1, 0.5), (2019, 2, 2, 1, 0.5)]),
    "category_monthly_trend": (
        "true",
        [
            ("soups", date(2020, 3, 1), 1, 1, 0, None),
            ("soups", date(2021, 3, 1), 1, 1, 1, 1.0),
            ("kites", date(2021, 3, 1), 1, 1, 0, None),
        ],
    ),
    "daily_post_spikes": (
        "true",
        [
            ("Mu", date(2020, 1, 1), 5, 0),
            ("Mu", date(2020, 1, 2), 42, 5),
            ("Mu", date(2020, 1, 31), 5, 5),
        ],
    ),
    "geo_grid_density": ("true", [(10, -1, 2, "soups", 2)]),
    "media_mix_by_category": (
        "true",
        [
            ("soups", 2, 1, 0, 1, 1.0),
            ("kites", 1, 0, 1, 0, 0.0),
            (None, 1, 0, 0, 1, 0.0),
        ],
    ),
    "column_quality_profile": (
        "column_name IN ('index', 'category', 'follower_count')",
        [
            ("raw_pins", "index", 6, 1, 0, 0, 3, 0),
            ("raw_pins", "category", 6, 0, 0, 1, 3, 0),
            ("raw_pins", "follower_count", 6, 0, 1, 0, 5, 1),
        ],
    ),
    "validate_posts": (
        "ind < 100",
        [(2, "bad_followers")]
        + [
            (3, rule)
            for rule in (
                "no_category",
                "bad_followers",
                "bad_time",
                "bad_coordinates",
                "bad_age",
            )
        ],
    ),
    "source_delivery_audit": (
        "kind <> 'geo'",
        [("batch", "pin", 2, 1, 1, 0, 0, 0), ("stream", "pin", 2, 1, 0, 1, 1, 1)]
        + [("batch", "user", 0, 0, 0, 0, 0, 1), ("stream", "user", 0, 0, 0, 0, 0, 0)],
    ),
    "stream_trending_tags": (
        f"(unix_seconds(window_start) - {NOON.timestamp()}) / 3600 IN (-18, 0, 6)",
        [
            (datetime(2025, 1, 19, 18), 1, "kite", 1),
            (datetime(2025, 1, 19, 18), 2, "rye", 1),
        ]
        + [
            (datetime(2025, 1, 20, 12), 1, "rye", 2),
            (datetime(2025, 1, 20, 12), 2, "kite", 1),
        ]
        + [(datetime(2025, 1, 20, 18), 1, "rye", 1)],
    ),
    "conflicting_fields": (
        "conflicting_posts > 0 AND kind = 'pin'",
        [
            ("pin", column, 2, 1)
            for column in ("category", "follower_count", "is_image_or_video")
        ],
    ),
    "record_arrival_lag": (
        "wait_seconds = 60",
        [
            ("pin", 60, 2, 1.0),
            ("geo", 60, 1, 0.5),
            ("user", 60, 0, 0.0),
            ("all", 60, 0, 0.0),
        ],
    ),
    "spelling_variants": ("true", [("country", "ys ", "Ys", 1)]),
    "infer_missing_countries": ("true", [(2, 10.4, -0.3, "Ys", 1.0)]),
    "daily_value_drift": (
        "true",
        [
            (NOON.date(), "category", 1, 6, 1 / 3),
            (NOON.date(), "follower_count", 1, 4, 0.5),
            (NOON.date(), "age", 1, 3, 1 / 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("worked"),
        raw_pins=[dict(zip(PIN_FIELDS, pin, strict=True)) for pin in PINS],
        raw_geo=[
            *GEO,
            *(
                (100 + n, day, None, None, "Mu")
                for day, post_count in BURST_COUNTS_BY_DATE.items()
                for n in range(post_count)
            ),
        ],
        raw_users=USERS,
        source_pins=[{"index": 1}, {"index": 2}],
        topic_lines=[
            (n, topic, 0, NOON, json.dumps(record))
            for n, (topic, record) in enumerate(TOPIC_LINES)
        ],
        stream_records=[
            (n, route, json.dumps(payload).encode(), at(minutes))
            for n, (minutes, route, payload) in enumerate(STREAM_RECORDS)
        ],
    )

    def run_query(name: str) -> list:
        return (
            discover_queries()[name](spark, dataset_dir)
            .filter(EXPECTED_RESULTS[name][0])
            .collect()
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_RESULTS[name][1])
