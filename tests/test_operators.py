"""Tests for the operators against brute-force results on skewed data (a third or more of the rows share one key)."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.operators.graphs import connected_components, page_rank
from corkboard.operators.joins import (
    HotKeys,
    count_pairs,
    count_by_post,
    detect_hot_keys,
)
from corkboard.operators.quantiles import (
    approximate_median,
    exact_quantiles,
    value_bucket,
)
from corkboard.operators.ranking import (
    max_row_per_key,
    argmax,
    top_n_per_key,
    with_running_total,
)
from corkboard.operators.sequences import sessionize, compute_value_runs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    strip_timezone,
    collect_rows,
    table,
)

WEIGHTED_SCHEMA = "key string, value int, weight bigint"
EDGE_SCHEMA = "src bigint, dst bigint"


def test_count_pairs_counts_a_trillion_pairs_without_materializing_them(spark):
    duplicates_df = spark.range(1_000_000).select(F.lit(7).alias("ind"))
    assert collect_rows(
        count_pairs(count_by_post(duplicates_df), count_by_post(duplicates_df))
    ) == [(7, 10**12)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    keys = [*[7] * 300, *[8] * 120, *[None] * 100, *range(50)]
    left_df = table(spark, list(enumerate(keys)), "row int, key int")
    right_df = table(
        spark,
        [(7, "a"), (7, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, partner string",
    )
    hot_keys = HotKeys.of(left_df, ["key"], rows_per_task=50)

    assert_same_rows(
        hot_keys.join(left_df, right_df, how), left_df.join(right_df, "key", how)
    )
    rows_per_salt = Counter(
        collect_rows(hot_keys.deal(left_df).filter("key = 7"), "_part")
    )
    assert len(rows_per_salt) == 7 and max(rows_per_salt.values()) < 70
    assert (
        hot_keys.deal(left_df).filter("key IS NULL").select("_part").distinct().count()
        == 100
    )
    assert hot_keys.copy(right_df).filter("key = 3").count() == 1


def test_exact_quantiles_match_numpy_on_values_repeated_by_weight(spark):
    rng = random.Random(1)
    values = [
        None,
        -(2**31),
        2**31 - 1,
        -1,
        0,
        65_535,
        65_536,
        *(rng.randrange(-(10**6), 10**6) for _ in range(40)),
    ]
    rows = [
        (rng.choice(["hot", "hot", "b", None]), rng.choice(values), rng.randint(1, 5))
        for _ in range(300)
    ]
    rows += [("single", 4, 1), ("extremes", -(2**31), 1), ("extremes", 2**31 - 1, 1)]
    probabilities = {"least": 0.0, "quarter": 0.25, "median": 0.5, "most": 1.0}

    expected = [("unknown", 0, None, None, None, None)]
    for key in {key for key, _, _ in rows}:
        expanded = [
            value
            for row_key, value, weight in rows
            if row_key == key and value is not None
            for _ in range(weight)
        ]
        expected.append(
            (
                key,
                len(expanded),
                *map(float, np.quantile(expanded, list(probabilities.values()))),
            )
        )
    weighted_df = table(spark, [*rows, ("unknown", None, 3)], WEIGHTED_SCHEMA)
    assert_same_rows(
        exact_quantiles(weighted_df, ["key"], "value", "weight", probabilities),
        expected,
    )


def test_key_exceeding_per_task_row_share_is_salted(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    key_counts_df, hot_keys = detect_hot_keys(skewed_df.groupBy("key").count(), ["key"])
    assert collect_rows(hot_keys.parts) == [(0, 3)]
    assert_same_rows(
        hot_keys.join(skewed_df, key_counts_df), skewed_df.join(key_counts_df, "key")
    )


def test_64_bit_values_have_bounded_bucket_count_and_exact_median(spark):
    scaled_hash = F.xxhash64("id") / F.pow(2, F.col("id") % 3 * 16)
    df = spark.range(400_001).select(
        scaled_hash.try_cast("bigint").alias("value"), F.lit(1).alias("weight")
    )
    values, buckets = (
        df.select("value", value_bucket(F.col("value")))
        .orderBy("value")
        .toArrow()
        .columns
    )
    assert (np.diff(buckets) >= 0).all() and len(buckets.unique()) < 2**17
    median = exact_quantiles(df, [], "value", "weight", {"median": 0.5}).first().median
    assert median == values[200_000].as_py()


def test_exact_median_handles_weights_beyond_double_precision(spark):
    rows = [
        ("even", 1, 2**60),
        ("even", 3, 2**60),
        ("odd", 1, 2**60),
        ("odd", 3, 2**60 + 1),
    ]
    medians_df = exact_quantiles(
        table(spark, rows, WEIGHTED_SCHEMA), ["key"], "value", "weight", {"median": 0.5}
    )
    assert dict(collect_rows(medians_df, "key", "median")) == {"even": 2.0, "odd": 3.0}


def test_approximate_median_has_bounded_rank_error_with_skewed_weights(spark):
    rng = random.Random(2)
    rows = [
        ("a", value, rng.randrange(1, 2 ** rng.randint(1, 40)))
        for value in range(20_000)
    ]
    weighted_df = table(
        spark, [*rows, ("a", None, 2**50), ("unknown", None, 3)], WEIGHTED_SCHEMA
    )
    results = {
        key: stats
        for key, *stats in approximate_median(
            weighted_df, ["key"], "value", "weight"
        ).collect()
    }

    total_weight, median = results["a"]
    assert total_weight == sum(weight for _, _, weight in rows)
    assert (
        sum(weight for _, value, weight in rows if value < median)
        <= 0.505 * total_weight
    )
    assert (
        sum(weight for _, value, weight in rows if value > median)
        <= 0.505 * total_weight
    )
    assert results["unknown"] == [0, None]


def test_running_total_accumulates_across_buckets(spark):
    rows = [(key, value, value % 4) for key in ("a", None) for value in range(50)]
    bucket = F.floor(F.col("value") / 7)
    totals_df = with_running_total(
        table(spark, rows, WEIGHTED_SCHEMA), ["key"], bucket, ["value"], F.col("weight")
    )
    expected = [
        (*row, sum(preceding % 4 for preceding in range(row[1])), 73) for row in rows
    ]
    assert_same_rows(totals_df, expected)


def test_max_row_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = table(
        spark,
        [("a", None, 9), ("a", -5, None), ("a", -6, 8), ("b", None, None)],
        WEIGHTED_SCHEMA,
    )
    assert_same_rows(
        max_row_per_key(df, ["key"], ["value"]), [("a", -5, None), ("b", None, None)]
    )


def test_argmax_breaks_ties_by_code_point(spark):
    # In UTF-16 order, U+1F9F6 (a surrogate pair) would sort before U+FFEE.
    df = table(
        spark, [("🧶", 2), ("￮", 2), ("a", 1), (None, 3)], "name string, score int"
    )
    assert df.agg(argmax("name", "score")).first()[0] == "￮"


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(1000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert_same_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize(
    "cuts",
    [[], [100.0], [float(cut) for cut in range(0, 200, 3)]],
    ids=["none", "one", "many"],
)
def test_value_runs_are_independent_of_partition_boundaries(spark, cuts):
    rng = random.Random(3)
    keys = [rng.choice(["hot", "hot", "hot", "steady", "b"]) for _ in range(200)]
    rows = [
        (key, order, int(key != "steady" and rng.random() < 0.3), -order)
        for order, key in enumerate(keys)
    ]

    expected = []
    for key in set(keys):
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[2]
            )
        ]
        run_starts = [run[0][3] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][2], run_starts[n], run_starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    df = table(
        spark,
        rng.sample(rows, len(rows)),
        "name string, number int, level int, mark int",
    )
    assert_same_rows(
        compute_value_runs(df, "name", "number", "level", "mark", cuts), expected
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    just_after_gap = at(90) + timedelta(microseconds=1)
    events = [
        ("a", at(0)),
        ("a", at(0)),
        ("a", at(30)),
        ("a", at(60)),
        ("a", just_after_gap),
        ("b", at(75)),
    ]
    sessions_df = sessionize(
        table(spark, events, "key string, time timestamp"),
        "key",
        "time",
        timedelta(minutes=30),
    )
    expected = [
        ("a", at(0), at(60), 4),
        ("a", just_after_gap, just_after_gap, 1),
        ("b", at(75), at(75), 1),
    ]
    assert_same_rows(
        sessions_df,
        [
            (key, strip_timezone(start), strip_timezone(end), count)
            for key, start, end, count in expected
        ],
    )


def test_connected_components_match_brute_force_on_chain_hub_and_random_edges(spark):
    rng = random.Random(4)
    chain_edges = [(node, node + 1) for node in range(300)]
    hub_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = chain_edges + hub_edges + random_edges + hub_edges[:5]
    components_df = connected_components(
        table(spark, [*edges, (9999, 9999), (5, None)], EDGE_SCHEMA), links_per_task=50
    )
    assert brute_force.group_by_label(
        collect_rows(components_df, "node", "component")
    ) == brute_force.components(edges)


def test_page_rank_matches_brute_force_with_cycles_and_dangling_nodes(spark):
    rng = random.Random(5)
    edges = {tuple(rng.sample(range(40), 2)) for _ in range(70)} | {
        (100, 101),
        (101, 100),
        (3, 100),
    }
    ranks = page_rank(table(spark, edges, EDGE_SCHEMA)).collect()
    assert {row.node: row.score for row in ranks} == pytest.approx(
        brute_force.page_rank(edges), abs=1e-9
    )
    assert Counter({row.node: row.links_in for row in ranks}) == Counter(
        dst for _, dst in edges
    )


def test_page_rank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(table(spark, [(1, 2)], EDGE_SCHEMA), damping=1.0)
