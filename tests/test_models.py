"""Tests that models beat naive baselines on held-out posts, avoid data leakage and handle edge-case rows."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.analytics.categories import monthly_posts
from corkboard.analytics.posts import best_pins, build_wide_posts
from corkboard.models.categories import predict_category
from corkboard.models.followers import estimate_followers
from corkboard.models.forecast import forecast_posts
from corkboard.models.holdout import is_held_out
from corkboard.models.regions import cluster_locations
from corkboard.models.themes import infer_description_topics
from corkboard.plans import categories_sql, cleaning_sql, models
from corkboard.plans.common_sql import VALID_COORDINATES, build_query, explode_tags
from corkboard.records import GEO, PIN
from corkboard.sources.dataset import Dataset
from tests import brute_force
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_cleaned_df,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
    table,
    write_dataset,
)


def replace_held_out_labels(posts_df, label_col, replacement):
    return posts_df.withColumn(
        label_col, F.when(is_held_out(), replacement).otherwise(F.col(label_col))
    )


def test_category_predictions_beat_majority_class_baseline(spark, datasets):
    posts_pdf = (
        models.predict_category(spark, datasets["sf0.01"])
        .toPandas()
        .dropna(subset="category")
    )
    held_out_pdf = posts_pdf[posts_pdf.held_out]
    majority_class = posts_pdf[~posts_pdf.held_out].category.mode()[0]
    accuracy = (held_out_pdf.predicted_category == held_out_pdf.category).mean()
    assert accuracy >= (held_out_pdf.category == majority_class).mean() + 0.2


def test_category_predictions_cover_all_posts_without_leakage_for_any_batch_size(
    spark, datasets
):
    posts_df = best_pins(Dataset(spark, datasets["odd"]).pins())
    predictions_df = predict_category(posts_df, is_held_out())
    assert_same_rows(
        predictions_df.select("ind", "category"), posts_df.select("ind", "category")
    )
    training_categories = collect_rows(
        predictions_df.where("NOT held_out AND category IS NOT NULL"), "category"
    )
    assert set(collect_rows(predictions_df, "predicted_category")) <= set(
        training_categories
    )

    rerun_df = predict_category(
        replace_held_out_labels(posts_df, "category", "leak"),
        is_held_out(),
        categories_per_model=2,
    )
    assert_same_rows(rerun_df.drop("category"), predictions_df.drop("category"))


def test_category_predictions_are_null_without_training_labels(spark):
    posts_df = create_cleaned_df(
        spark, PIN, [{"index": 5, "category": "soups"}, {"index": 6, "title": "Rye"}]
    )
    assert_same_rows(
        predict_category(posts_df, is_held_out()),
        [(5, "soups", True, None), (6, None, False, None)],
    )


def test_follower_estimates_beat_median_baseline(spark, datasets):
    posts_pdf = (
        models.estimate_followers(spark, datasets["sf0.01"])
        .toPandas()
        .query("follower_count >= 0")
    )
    held_out_pdf = posts_pdf[posts_pdf.held_out]
    median = posts_pdf[~posts_pdf.held_out].follower_count.median()

    def mean_absolute_log_error(estimates):
        return np.abs(
            np.log1p(estimates) - np.log1p(held_out_pdf.follower_count)
        ).mean()

    assert mean_absolute_log_error(
        held_out_pdf.estimated_followers
    ) <= 0.9 * mean_absolute_log_error(median)


def test_follower_estimates_cover_all_posts_without_leakage(spark, datasets):
    data = Dataset(spark, datasets["odd"])
    posts_df = build_wide_posts(data.pins(), data.geo(), data.users())
    estimates_df = estimate_followers(posts_df, is_held_out())
    expected = fetch_sql_rows(
        f"SELECT ind, follower_count, ind % 5 = 0 FROM ({cleaning_sql.POST_WIDE_TABLE})",
        data.folder,
    )
    assert_same_rows(estimates_df.drop("estimated_followers"), expected)
    assert all(
        0 <= estimate < 2**31
        for (estimate,) in collect_rows(estimates_df, "estimated_followers")
    )

    rerun_df = estimate_followers(
        replace_held_out_labels(posts_df, "follower_count", 10**9), is_held_out()
    )
    assert_same_rows(
        rerun_df.drop("follower_count"), estimates_df.drop("follower_count")
    )


def get_tags_by_poster(dataset_dir, predicate: str) -> dict[str, set[str]]:
    sql = f"SELECT poster_name, list(tag) FROM {explode_tags('attributed_pins')} WHERE {predicate} GROUP BY ALL"
    return {
        poster: set(tags)
        for poster, tags in fetch_sql_rows(build_query(sql), dataset_dir)
    }


def assert_five_unused_tags_per_poster(recommendations, training_tags) -> None:
    vocabulary = set().union(*training_tags.values())
    expected = [
        (poster, n + 1)
        for poster, used in training_tags.items()
        for n in range(min(5, len(vocabulary) - len(used)))
    ]
    assert_same_rows(
        [(poster, position) for poster, position, _ in recommendations], expected
    )
    assert len({(poster, tag) for poster, _, tag in recommendations}) == len(
        recommendations
    )
    assert all(
        tag in vocabulary and tag not in training_tags[poster]
        for poster, _, tag in recommendations
    )


def test_tag_recommendations_beat_popularity_baseline(spark, datasets):
    training_tags, held_out_tags = (
        get_tags_by_poster(datasets["sf0.1"], f"ind % 5 {op} 0") for op in ("<>", "=")
    )
    recommendations = collect_rows(models.recommend_tags(spark, datasets["sf0.1"]))
    assert_five_unused_tags_per_poster(recommendations, training_tags)

    popularity_sql = f"""SELECT tag FROM {explode_tags("attributed_pins")} WHERE ind % 5 <> 0
        GROUP BY tag ORDER BY count(DISTINCT poster_name) DESC, tag"""
    ranked_tags = [
        tag for (tag,) in fetch_sql_rows(build_query(popularity_sql), datasets["sf0.1"])
    ]
    baseline_hits = sum(
        tag in held_out_tags.get(poster, ())
        for poster, used in training_tags.items()
        for tag in [tag for tag in ranked_tags[: len(used) + 5] if tag not in used][:5]
    )
    assert (
        sum(tag in held_out_tags.get(poster, ()) for poster, _, tag in recommendations)
        >= 1.2 * baseline_hits
    )


def test_tag_recommendations_handle_edge_cases_without_leakage(
    spark, datasets, tmp_path
):
    recommendations = collect_rows(models.recommend_tags(spark, datasets["odd"]))
    assert_five_unused_tags_per_poster(
        recommendations, get_tags_by_poster(datasets["odd"], "ind % 5 <> 0")
    )

    extra_held_out_pins = [
        {"index": 500 + 5 * n, "poster_name": "Bo", "tag_list": "leak,rye,wind"}
        for n in range(50)
    ]
    modified_dir = write_dataset(
        tmp_path, raw_pins=generate_edge_case_tables()["raw_pins"] + extra_held_out_pins
    )
    assert_same_rows(models.recommend_tags(spark, modified_dir), recommendations)


def test_forecast_beats_historical_monthly_mean_baseline(spark, datasets):
    forecast_pdf = models.forecast_category_posts(spark, datasets["sf0.1"]).toPandas()
    monthly_pdf = (
        connect_duckdb(datasets["sf0.1"])
        .sql(categories_sql.CATEGORY_MONTHLY_TREND)
        .df()
    )
    monthly_means = (
        monthly_pdf[monthly_pdf.month_start.dt.year.between(2018, 2022)]
        .groupby("category")
        .posts.sum()
        / 60
    )
    baseline_error = (
        (forecast_pdf.category.map(monthly_means).fillna(0) - forecast_pdf.actual_posts)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast_posts - forecast_pdf.actual_posts
    ).abs().sum() <= 0.8 * baseline_error


@pytest.mark.parametrize("year", [2015, 2020, 2024])
def test_forecast_covers_twelve_months_per_historical_category_without_leakage(
    spark, datasets, year
):
    data = Dataset(spark, datasets["odd"])
    monthly_df = monthly_posts(data.pins(), data.geo())
    actual_counts = {
        (category, month): post_count
        for category, month, post_count in monthly_df.collect()
    }
    forecast_rows = forecast_posts(monthly_df, year).collect()

    historical_categories = {
        category for category, month in actual_counts if month.year < year
    }
    expected_months = [
        (category, year, month + 1)
        for category in historical_categories
        for month in range(12)
    ]
    assert_same_rows(
        [
            (row.category, row.month_start.year, row.month_start.month)
            for row in forecast_rows
        ],
        expected_months,
    )
    assert all(
        row.actual_posts == actual_counts.get(row[:2], 0)
        and 0 <= row.forecast_posts < np.inf
        for row in forecast_rows
    )
    history_only_forecast_df = forecast_posts(
        monthly_df.where(F.year("month_start") < year), year
    ).drop("actual_posts")
    assert_same_rows(
        history_only_forecast_df,
        [(*row[:2], row.forecast_posts) for row in forecast_rows],
    )


def test_forecast_uses_full_history_and_weights_recent_years_higher(spark):
    years = {
        "old": range(2016, 2019),
        "recent": range(2021, 2024),
        "steady": range(2016, 2024),
    }
    rows = [
        (category, date(year, month, 1), 1000)
        for category in years
        for year in years[category]
        for month in range(1, 13)
    ]
    monthly_df = table(
        spark,
        [*rows, ("stray", date(1970, 1, 1), 1)],
        "category string, month_start date, posts long",
    )
    totals = dict(
        forecast_posts(monthly_df, 2024)
        .groupBy("category")
        .sum("forecast_posts")
        .collect()
    )
    assert (
        0
        < totals["stray"]
        < totals["old"]
        < totals["recent"]
        < totals["steady"]
        == pytest.approx(12_000, rel=0.2)
    )


def assert_compact_clusters(clusters_df) -> None:
    pdf = clusters_df.toPandas()
    points = pdf[["latitude", "longitude"]]
    centroids = pdf[["centre_latitude", "centre_longitude"]].to_numpy()
    distinct_centroids = np.unique(centroids, axis=0)
    assert pdf.cluster.between(0, 19).all() and pdf.cluster.nunique() == len(
        distinct_centroids
    )
    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    assert np.allclose(
        squared_distances,
        ((points.to_numpy()[:, None] - distinct_centroids) ** 2)
        .sum(axis=2)
        .min(axis=1),
    )
    assert (
        np.linalg.norm(
            points.groupby(pdf.cluster).transform("mean") - centroids, axis=1
        ).max()
        <= 0.5
    )
    assert (
        squared_distances.sum()
        <= 0.1 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("dataset", ["odd", "sf0.001", "sf0.1"])
def test_locations_are_assigned_to_nearest_centroid_in_compact_clusters(
    spark, datasets, dataset
):
    clusters_df = models.location_clusters(spark, datasets[dataset])
    locations_sql = f"SELECT DISTINCT ind, latitude, longitude FROM raw_geo WHERE ind IS NOT NULL AND {VALID_COORDINATES}"
    assert_same_rows(
        clusters_df.select("ind", "latitude", "longitude"),
        fetch_sql_rows(locations_sql, datasets[dataset]),
    )
    assert_compact_clusters(clusters_df)


@pytest.mark.parametrize(
    "points, side",
    [(1, 0), (5, 0), (2, 0.1), (3000, 0.0001), (3000, 0.2), (3000, 0.45)],
)
def test_clusters_stay_compact_for_closely_spaced_locations(spark, points, side):
    rng = random.Random(3)
    rows = [
        (ind, None, 50 + side * rng.random(), 8 + side * rng.random(), None)
        for ind in range(points)
    ]
    clusters_df = cluster_locations(create_cleaned_df(spark, GEO, rows))
    assert clusters_df.count() == points
    assert_compact_clusters(clusters_df)


def test_topic_model_finds_rare_topic_in_large_vocabulary(spark):
    topic_words = [f"rye{i}" for i in range(12)]
    rows = [
        {"index": n, "description": " ".join((topic_words * 2)[n : n + 4])}
        for n in range(12)
    ]
    noise_rows = [
        {"index": -n, "description": " ".join(f"w{i}" for i in range(70_000))}
        for n in range(1, 6)
    ]
    topics_df = infer_description_topics(
        create_cleaned_df(spark, PIN, rows + noise_rows), themes=2
    ).where("ind >= 0")
    ((top_words,),) = set(collect_rows(topics_df, "leading_words"))
    assert len(top_words.split()) == 10 and set(top_words.split()) <= set(topic_words)


def test_topic_model_recovers_synthetic_topics_and_assigns_every_post_a_distribution(
    spark,
):
    rng = random.Random(7)
    topic_words = [
        [f"{topic}{i}" for i in range(30)] for topic in ("rye", "kite", "clay")
    ]
    rows = [
        {
            "index": n,
            "title": "The",
            "description": " ".join(rng.sample(topic_words[n % 3], 8)),
        }
        for n in range(600)
    ]
    edge_case_rows = [{"index": -1}, {"index": -2, "title": "", "description": "🧶 !?"}]
    topics_pdf = (
        infer_description_topics(
            create_cleaned_df(spark, PIN, rows + edge_case_rows), themes=3
        )
        .toPandas()
        .set_index("ind")
    )

    assert topics_pdf.theme_shares.map(sum).to_dict() == pytest.approx(
        dict.fromkeys(range(-2, 600), 1.0)
    )
    assert (
        topics_pdf.loc[[-1, -2], ["main_theme", "leading_words"]].isna().all(axis=None)
    )
    valid_pdf = topics_pdf.query("ind >= 0")
    assert brute_force.group_by_label(valid_pdf.main_theme.items()) == {
        frozenset(range(start, 600, 3)) for start in range(3)
    }
    assert all(
        set(top_words.split()) <= set(topic_words[ind % 3])
        for ind, top_words in valid_pdf.leading_words.items()
    )


def test_unsupervised_topics_predict_held_out_categories(spark, datasets):
    categories_df = (
        best_pins(Dataset(spark, datasets["sf0.1"]).pins())
        .select("ind", "category")
        .dropna()
    )
    topics_df = models.description_topics(spark, datasets["sf0.1"]).select(
        "ind", "main_theme"
    )
    posts_pdf = topics_df.join(categories_df, "ind").toPandas()
    training_pdf = posts_pdf[posts_pdf.ind % 5 != 0]
    held_out_pdf = posts_pdf[posts_pdf.ind % 5 == 0]
    top_category_by_topic = training_pdf.groupby("main_theme").category.agg(
        lambda categories: categories.mode()[0]
    )
    assert (
        held_out_pdf.main_theme.map(top_category_by_topic) == held_out_pdf.category
    ).mean() >= 0.65
