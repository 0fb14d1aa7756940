"""Tests for the cleaning rules and their column functions, with ANSI mode on and off.

All malformed values are synthetic.
"""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from corkboard.functions.ages import age_group
from corkboard.functions.followers import literal_follower_count, true_follower_count
from corkboard.functions.geo import great_circle_km
from corkboard.functions.text import ERROR_MARKER, fingerprint, first_path, split_tags
from corkboard.functions.times import format_iso_time, parse_iso_time, utc_date
from corkboard.operators.cleaning import PIN_COLUMNS
from corkboard.records import GEO, PIN, USER
from tests.support import create_cleaned_df, collect_rows, settings, table


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps_values(
    spark, column_fn, expected: dict, input_type: str = "string"
) -> None:
    input_df = table(spark, [(value,) for value in expected], f"value {input_type}")
    results = [
        result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
    ]
    assert dict(zip(expected, results)) == expected


def test_literal_follower_count_expands_suffixes_and_truncates_fraction(spark):
    valid_cases = {
        "12": 12,
        "5k": 5000,
        "2M": 2_000_000,
        "1kk": 10**6,
        "1.5k": 1,
        "2147M": 2_147_000_000,
        "k": 0,
    }
    edge_cases = {
        " 7 ": 7,
        "\t7\n": 7,
        "-3": -3,
        "+4": 4,
        ".5": 0,
        "-.5": 0,
        "5.": 5,
        "0" * 20 + "9": 9,
    }
    invalid_cases = dict.fromkeys(
        [None, "", ".", "-", "10K", "2m", "1e3", "1,200", "2148M", "٣", "1 2", "9" * 30]
    )
    assert_maps_values(
        spark, literal_follower_count, valid_cases | edge_cases | invalid_cases
    )


def test_true_follower_count_applies_suffix_multiplier_exactly(spark):
    suffixed_cases = {
        "1.5k": 1500,
        "4.1M": 4_100_000,
        "10K": 10_000,
        "3000m": 3 * 10**9,
        "1.23456k": 1234,
        "-0.5k": -500,
    }
    unsuffixed_cases = {" 7 ": 7, "2.9": 2, str(2**63 - 1): 2**63 - 1}
    invalid_cases = dict.fromkeys(
        [None, "", "1kk", "1,200", "1e3", ".5k", ERROR_MARKER, str(2**63)]
    )
    assert_maps_values(
        spark, true_follower_count, suffixed_cases | unsuffixed_cases | invalid_cases
    )


def test_parse_iso_time_assumes_utc_without_offset(spark):
    instant = datetime(2021, 1, 2, 3, 4, 5)
    equivalent_inputs = [
        "2021-01-02T03:04:05",
        " 2021-01-02 03:04:05 ",
        "2021-01-02T03:04:05Z",
        "2021-01-01T21:34:05-05:30",
    ]
    edge_cases = {
        "2021-01-02": datetime(2021, 1, 2),
        "2021-01-02T03:04:05.1234569": instant.replace(microsecond=123456),
        # This time falls in the session time zone's daylight saving gap.
        "2021-10-03T02:30:00": datetime(2021, 10, 3, 2, 30),
    }
    invalid_cases = dict.fromkeys(
        [None, "", "now", "12:30", "31/12/2020", "2021-02-30", "2021-01-02T25:00:00"]
    )
    assert_maps_values(
        spark,
        parse_iso_time,
        dict.fromkeys(equivalent_inputs, instant) | edge_cases | invalid_cases,
    )


def test_format_iso_time_omits_zero_fractional_seconds(spark):
    expected = {
        datetime(2021, 10, 3, 2, 30, tzinfo=UTC): "2021-10-03T02:30:00",
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): "1969-12-31T23:59:59.500000",
        None: None,
    }
    assert_maps_values(spark, format_iso_time, expected, "timestamp")


def test_utc_date_handles_end_of_day_before_and_after_epoch(spark):
    expected = {
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC): date(year, 12, 31)
        for year in (1969, 2020)
    }
    assert_maps_values(spark, utc_date, expected, "timestamp")


def test_age_group_assigns_minors_and_null_ages_to_last_bucket(spark):
    boundary_cases = {
        18: "18-24",
        24: "18-24",
        25: "25-35",
        35: "25-35",
        36: "36-50",
        50: "36-50",
    }
    assert_maps_values(
        spark,
        age_group,
        boundary_cases | dict.fromkeys([51, 17, -1, None], "50+"),
        "int",
    )


def test_first_path_extracts_from_slash_to_whitespace(spark):
    assert_maps_values(
        spark,
        first_path,
        {
            "in /a/my dir": "/a/my",
            "1 / 2 in /a\tb": "/a",
            "none": "",
            "/": "",
            None: None,
        },
    )


def test_split_tags_trims_lowercases_and_deduplicates(spark):
    assert_maps_values(
        spark,
        split_tags,
        {" Rye , ,ÉTÉ,rye,red kite,": ["rye", "été", "red kite"], "": [], None: None},
    )


def test_error_marker_becomes_null_only_on_exact_match(spark):
    raw_record = {
        "index": 2**40,
        "title": ERROR_MARKER,
        "description": f"{ERROR_MARKER} ",
        "save_location": ERROR_MARKER,
    }
    pins_df = create_cleaned_df(spark, PIN, [raw_record, {}])
    assert tuple(pins_df.columns) == PIN_COLUMNS
    assert collect_rows(pins_df, "ind", "title", "description", "save_location") == [
        (2**40, None, f"{ERROR_MARKER} ", None),
        (None, None, None, None),
    ]


def test_coordinates_preserve_null_and_out_of_range_values(spark):
    geo_df = create_cleaned_df(
        spark, GEO, [{"longitude": 999.0, "country": ERROR_MARKER}, {}]
    )
    assert collect_rows(geo_df, "coordinates", "country") == [
        ([None, 999.0], ERROR_MARKER),
        ([None, None], None),
    ]


def test_user_name_requires_first_and_last_name(spark):
    names = [("Ana", "Lind"), ("Ana", None), ("", "")]
    users_df = create_cleaned_df(
        spark, USER, [{"first_name": first, "last_name": last} for first, last in names]
    )
    assert collect_rows(users_df, "user_name") == [("Ana  Lind",), (None,), ("  ",)]


def test_fingerprint_distinguishes_same_text_in_different_columns(spark):
    df = table(
        spark,
        [("ab", None), (None, "ab"), ("a", "b"), ("ab", ""), ("ab", "")],
        "x string, y string",
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 4


def test_great_circle_km_handles_antimeridian_and_poles(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (12.3, 4.5, 12.3, 4.5),
    ]
    pairs_df = table(spark, point_pairs, "a double, b double, c double, d double")
    one_degree_km = pytest.approx(111.195, abs=0.001)
    assert collect_rows(pairs_df.select(great_circle_km(*map(F.col, "abcd")))) == [
        (one_degree_km,),
        (one_degree_km,),
        (0.0,),
    ]
