"""Tests for the poster, tag and grid cell graphs against brute-force results or synthetic ground truth."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from corkboard.analytics import places, related, tags
from corkboard.operators.graphs import communities
from corkboard.plans import posters
from corkboard.plans.common_sql import build_query, explode_tags
from corkboard.records import GEO, PIN
from corkboard.sources.dataset import Dataset
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_cleaned_df,
    collect_rows,
    fetch_sql_rows,
    table,
)

_ORDERED_IMAGE_USES_SQL = build_query(
    """SELECT image_src, ind, poster_name FROM attributed_pins LEFT JOIN post_times USING (ind)
    ORDER BY posted_at NULLS LAST, ind, poster_name"""
)


def get_uses_by_image(dataset_dir) -> list[list[tuple]]:
    uses_by_image = defaultdict(list)
    for image, ind, poster in fetch_sql_rows(_ORDERED_IMAGE_USES_SQL, dataset_dir):
        if image:
            uses_by_image[image].append((ind, poster))
    return list(uses_by_image.values())


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_repost_groups_are_connected_components_of_posters_sharing_images(
    spark, datasets, dataset
):
    singletons = [
        [poster]
        for _, _, poster in fetch_sql_rows(_ORDERED_IMAGE_USES_SQL, datasets[dataset])
    ]
    posters_per_image = [
        [poster for _, poster in uses] for uses in get_uses_by_image(datasets[dataset])
    ]
    components = brute_force.components(singletons + posters_per_image)
    expected = [
        (poster, min(component), len(component))
        for component in components
        for poster in component
    ]
    assert_same_rows(posters.repost_groups(spark, datasets[dataset]), expected)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_poster_influence_matches_page_rank_of_repost_graph(spark, datasets, dataset):
    reposted_image_uses = [
        uses
        for uses in get_uses_by_image(datasets[dataset])
        if len({ind for ind, _ in uses}) > 1
    ]
    edges = {
        (poster, uses[0][1])
        for uses in reposted_image_uses
        for _, poster in uses
        if poster != uses[0][1]
    }
    ranks = posters.poster_influence(spark, datasets[dataset]).collect()
    assert {row.poster_name: row.score for row in ranks} == pytest.approx(
        brute_force.page_rank(edges), abs=1e-9
    )
    assert Counter({row.poster_name: row.reposters for row in ranks}) == Counter(
        original_poster for _, original_poster in edges
    )


def test_community_detection_recovers_synthetic_communities_despite_hub_tag(spark):
    rng = random.Random(6)
    true_communities = [
        [f"{topic}-{i}" for i in range(6)] for topic in ("rye", "kite", "clay", "wool")
    ]
    tag_lists = [
        [
            *rng.sample(rng.choice(true_communities), 3),
            *["ideas"] * (rng.random() < 0.5),
        ]
        for _ in range(800)
    ]
    rows = [
        {"index": ind, "tag_list": ",".join(tag_list)}
        for ind, tag_list in enumerate(tag_lists)
    ]
    edge_case_rows = [{}, {"index": 1}, {"tag_list": "rye-0,kite-0"}, *rows[:1] * 400]
    communities_df = tags.detect_tag_communities(
        create_cleaned_df(spark, PIN, rows + edge_case_rows)
    ).where("tag <> 'ideas'")
    assert brute_force.group_by_label(
        collect_rows(communities_df, "tag", "community")
    ) == set(map(frozenset, true_communities))


def test_community_label_propagates_along_chain_until_convergence(spark):
    chain_df = table(
        spark,
        [(node, node + 1, node + 1) for node in range(16)],
        "src int, dst int, weight bigint",
    )
    assignments = collect_rows(communities(chain_df))
    assert (
        len(assignments) == 17 and len({community for _, community in assignments}) == 1
    )


def test_communities_cover_all_sample_tags_and_are_finer_grained_than_categories(
    spark, datasets
):
    communities_pdf = (
        tags.detect_tag_communities(Dataset(spark, datasets["sf0.1"]).pins())
        .toPandas()
        .set_index("tag")
    )
    tag_usage_sql = f"SELECT tag, count(DISTINCT ind), mode(lower(trim(category))) FROM {explode_tags('pins')} GROUP BY tag"
    rows = fetch_sql_rows(build_query(tag_usage_sql), datasets["sf0.1"])
    assert (
        communities_pdf.posts.to_dict()
        == {tag: post_count for tag, post_count, _ in rows}
        and communities_pdf.index.is_unique
    )

    large_pdf = communities_pdf.assign(
        category={tag: category for tag, _, category in rows}
    ).query("community_size >= 5")
    assert large_pdf.community.nunique() >= 2 * large_pdf.category.nunique()
    assert large_pdf.groupby(["community", "category"]).size().groupby(
        "community"
    ).max().sum() >= 0.85 * len(large_pdf)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_related_posts_have_exact_jaccard_scores_and_are_near_optimal(
    spark, datasets, dataset
):
    tags_by_post = defaultdict(set)
    posts_by_tag = defaultdict(set)
    actual = defaultdict(list)
    for ind, tag in fetch_sql_rows(
        build_query(f"SELECT ind, tag FROM {explode_tags('pins')}"), datasets[dataset]
    ):
        tags_by_post[ind].add(tag)
        posts_by_tag[tag].add(ind)
    for ind, *row in sorted(
        collect_rows(related.related_posts(Dataset(spark, datasets[dataset]).pins()))
    ):
        actual[ind].append(row)

    optimal_score_sum = 0
    for ind, post_tags in tags_by_post.items():
        overlap = Counter(
            other for tag in post_tags for other in posts_by_tag[tag] if other != ind
        )
        similarity = {
            other: count / len(post_tags | tags_by_post[other])
            for other, count in overlap.items()
        }
        ranked = sorted(
            {other for _, other, _, _ in actual[ind]},
            key=lambda other: (-similarity[other], other),
        )
        assert actual[ind] == [
            [rank, other, overlap[other], similarity[other]]
            for rank, other in enumerate(ranked, 1)
        ]
        assert len(ranked) == min(5, len(overlap))
        optimal_score_sum += sum(sorted(similarity.values())[-5:])
    assert (
        sum(row[-1] for rows in actual.values() for row in rows)
        >= 0.99 * optimal_score_sum
    )


def assert_top_related_by_jaccard(spark, tag_lists):
    pins_df = create_cleaned_df(
        spark,
        PIN,
        [
            {"index": ind, "tag_list": ",".join(tag_list)}
            for ind, tag_list in enumerate(tag_lists)
        ],
    )
    tag_sets = list(map(set, tag_lists))
    actual = defaultdict(dict)
    for ind, _, other, overlap, similarity in sorted(
        collect_rows(related.related_posts(pins_df))
    ):
        assert (overlap, similarity) == (
            len(tag_sets[ind] & tag_sets[other]),
            overlap / len(tag_sets[ind] | tag_sets[other]),
        )
        actual[ind][other] = similarity
    for ind, tag_set in enumerate(tag_sets):
        similarities = [
            len(tag_set & other) / len(tag_set | other)
            for other in tag_sets
            if other is not tag_set and tag_set & other
        ]
        assert list(actual[ind].values()) == sorted(similarities, reverse=True)[:5]


def test_short_tag_lists_do_not_displace_exact_or_near_duplicate_matches(spark):
    common_tags = [f"t{i}" for i in range(10)]
    near_duplicates = [[*common_tags, f"own{i}"] for i in range(20)]
    assert_top_related_by_jaccard(
        spark,
        [
            *list(combinations(common_tags, 3)) * 6,
            *[common_tags] * 360,
            *near_duplicates,
            ["alone"],
        ],
    )


@pytest.mark.parametrize("spread", [False, True])
def test_related_posts_finds_top_matches_for_long_lists_of_common_tags(
    spark, monkeypatch, spread
):
    if spread:
        monkeypatch.setattr(related, "_CARRIED_TAGS", 10)
        monkeypatch.setattr(related, "_SETS_PER_BLOCK", 8)
    rng = random.Random(0)
    common_tags = [f"t{i}" for i in range(30)]
    assert_top_related_by_jaccard(
        spark,
        [
            rng.sample(common_tags, rng.choice([1, 3, 5, 8, 9, 12, 12, 20]))
            for _ in range(600)
        ],
    )


def count_materialized_rows_for_related_posts(spark, monkeypatch, tag_lists) -> int:
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        assert_top_related_by_jaccard(spark, tag_lists)
    return sum(row_counts)


def test_related_posts_intermediate_tables_scale_linearly(spark, monkeypatch):
    rng = random.Random(1)
    common_tags = [f"t{i}" for i in range(100)]
    tag_lists = [
        rng.sample(common_tags, size) for _ in range(4) for size in range(1, 51)
    ]
    small_count, large_count = (
        count_materialized_rows_for_related_posts(spark, monkeypatch, tag_lists[:n])
        for n in (50, 200)
    )
    assert 0 < large_count <= 4.4 * small_count


def test_hotspots_connect_cells_diagonally_and_across_antimeridian(spark):
    coordinates = [(10.0, 179.9), (10.25, 180.0), (10.5, -179.7), (11.0, -179.7)]
    rows = [
        {"ind": ind, "latitude": lat, "longitude": lon}
        for lat, lon in coordinates
        for ind in range(5)
    ]
    duplicate_rows = [{"ind": 1, "latitude": 10.75, "longitude": -179.7}] * 9
    hotspots_df = places.find_hotspots(
        create_cleaned_df(spark, GEO, rows + duplicate_rows)
    )
    connected_cells = [
        (y, x, 5, 40, 719, 15) for y, x in ((40, 719), (41, -720), (42, -719))
    ]
    assert_same_rows(hotspots_df, [*connected_cells, (44, -719, 5, 44, -719, 5)])
