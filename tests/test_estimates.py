"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corkboard.analytics.audience import estimate_distinct_posters, poster_sketches
from corkboard.analytics.tags import frequent_tags
from corkboard.operators.sampling import sample_posts
from corkboard.plans import categories, posters, reports, tags
from corkboard.plans.common_sql import AGE_GROUP, build_query
from corkboard.sources.dataset import Dataset
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

parametrize_datasets = pytest.mark.parametrize("dataset", ["odd", "sf0.1"])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approximate_medians_are_within_one_percent_rank_error(
    spark, datasets, dataset
):
    followers_sql = f"SELECT {AGE_GROUP}, year(date_joined), follower_count FROM pins LEFT JOIN users USING (ind)"
    counts_by_group = defaultdict(list)
    for age_group, year, count in fetch_sql_rows(
        build_query(followers_sql), datasets[dataset]
    ):
        counts_by_group["median_followers_by_age_group", age_group].append(count)
        if year in range(2015, 2021):
            counts_by_group["median_followers_by_join_year", str(year)].append(count)
            counts_by_group["median_followers_by_joiner_age", age_group].append(count)

    medians = collect_rows(reports.approx_median_followers(spark, datasets[dataset]))
    assert sorted(row[:2] for row in medians) == sorted(counts_by_group)
    for report, key, num_non_null, median in medians:
        non_null_counts = [
            count for count in counts_by_group[report, key] if count is not None
        ]
        assert num_non_null == len(non_null_counts) and (median is None) == (
            not non_null_counts
        )
        assert sum(count < median for count in non_null_counts) <= 0.51 * len(
            non_null_counts
        )
        assert sum(count > median for count in non_null_counts) <= 0.51 * len(
            non_null_counts
        )


@parametrize_datasets
def test_poster_estimates_are_within_five_percent(spark, datasets, dataset):
    exact_sql = """SELECT country, year(timestamp), count(DISTINCT poster_name) FROM attributed_pins JOIN geo USING (ind)
        WHERE country IS NOT NULL AND timestamp IS NOT NULL GROUP BY country, ROLLUP (year(timestamp))"""
    expected = {
        (country, year): count
        for country, year, count in fetch_sql_rows(
            build_query(exact_sql), datasets[dataset]
        )
    }
    estimates = collect_rows(posters.approx_distinct_posters(spark, datasets[dataset]))
    assert {
        (country, year): count for country, year, count in estimates
    } == pytest.approx(expected, rel=0.05, abs=2)


def test_merging_overlapping_sketches_does_not_double_count_posters(spark):
    def build_sketches(start: int, end: int):
        posts_df = spark.range(start, end).select(
            F.col("id").alias("ind"),
            F.col("id").cast("string").alias("poster_name"),
            F.lit("Ys").alias("country"),
            F.timestamp_seconds(F.lit(0)).alias("timestamp"),
        )
        return poster_sketches(posts_df, posts_df)

    sketches_df = build_sketches(0, 60_000).union(build_sketches(40_000, 100_000))
    assert all(
        len(sketch) <= 2**14 + 64 for (sketch,) in collect_rows(sketches_df, "sketch")
    )
    estimates = dict(
        collect_rows(estimate_distinct_posters(sketches_df), "post_year", "posters")
    )
    assert estimates == pytest.approx({1970: 100_000, None: 100_000}, rel=0.03)


@parametrize_datasets
def test_frequent_tags_includes_heavy_hitters_and_excludes_rare_tags(
    spark, datasets, dataset
):
    exact_sql = """SELECT tag, count(*) FROM (
        SELECT unnest(list_distinct([lower(trim(item, ' ')) FOR item IN string_split(tag_list, ',')])) AS tag FROM pins)
        WHERE tag <> '' GROUP BY tag"""
    exact_counts = dict(fetch_sql_rows(build_query(exact_sql), datasets[dataset]))
    total = sum(exact_counts.values())
    estimates = dict(collect_rows(tags.approx_frequent_tags(spark, datasets[dataset])))
    assert {
        tag for tag in exact_counts if exact_counts[tag] >= 0.003 * total
    } <= estimates.keys()
    assert all(
        exact_counts[tag] >= 0.002 * total
        and abs(estimates[tag] - exact_counts[tag]) <= 0.001 * total
        for tag in estimates
    )


def test_frequent_tags_handles_cardinality_far_above_counter_capacity(spark):
    tag_col = (
        F.when(F.col("id") % 3 == 0, "hot")
        .when(F.col("id") % 300 == 1, "warm")
        .otherwise(F.col("id").cast("string"))
    )
    estimates = dict(
        collect_rows(
            frequent_tags(spark.range(600_000).select(tag_col.alias("tag_list")))
        )
    )
    assert estimates == pytest.approx({"hot": 200_000, "warm": 2000}, abs=600)


def test_sampled_category_counts_are_within_error_bound_for_every_group(
    spark, datasets
):
    exact_sql = """SELECT country, category, count(DISTINCT ind) FROM pins LEFT JOIN geo USING (ind)
        WHERE ind IS NOT NULL GROUP BY ALL"""
    estimate_rows = collect_rows(
        categories.sampled_category_by_country(spark, datasets["sf0.1"])
    )
    estimates = {
        (country, category): post_count
        for country, category, post_count in estimate_rows
    }
    for country, category, post_count in fetch_sql_rows(
        build_query(exact_sql), datasets["sf0.1"]
    ):
        assert (
            abs(estimates.pop((country, category), 0) - post_count)
            <= 15 * math.sqrt(post_count) + 30
        )
    assert not estimates


def test_sampled_category_counts_equal_scaled_counts_of_sampled_posts(spark, datasets):
    sampled_ids = [
        ind
        for (ind,) in collect_rows(
            sample_posts(Dataset(spark, datasets["odd"]).pins(), one_in=10), "ind"
        )
    ]
    expected_sql = f"""SELECT country, category, 10 * count(DISTINCT ind) FROM pins LEFT JOIN geo USING (ind)
        WHERE ind IN {sampled_ids} GROUP BY ALL"""
    assert sampled_ids
    estimates_df = categories.sampled_category_by_country(spark, datasets["odd"])
    assert_same_rows(
        estimates_df, fetch_sql_rows(build_query(expected_sql), datasets["odd"])
    )


def test_sampling_is_unbiased_for_evenly_spaced_ids(spark):
    ids_df = spark.range(0, 10**8, 1000).toDF("ind")
    assert sample_posts(ids_df, one_in=10).count() == pytest.approx(10_000, rel=0.05)
