"""Tests for the producers: published records round-trip to their source rows, and sampling is uniform and reproducible."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from corkboard.operators.sampling import sample_posts_with_replacement
from corkboard.plans import publishing
from corkboard.records import GEO, KINDS, PIN, USER
from corkboard.sources.dataset import Dataset
from tests.support import assert_same_rows, collect_rows


def source_rows(spark, dataset_dir) -> dict:
    sources = Dataset(spark, dataset_dir).sources()
    return {
        kind: {row[kind.id_field]: row for row in df.collect()}
        for kind, df in sources.items()
    }


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "query, address",
    [
        (publishing.publish_topic_files, "topic"),
        (publishing.publish_stream_records, "route"),
    ],
)
def test_published_records_round_trip_to_source_rows(
    spark, datasets, dataset, query, address
):
    expected = []
    for kind, rows_by_id in source_rows(spark, datasets[dataset]).items():
        for ind, row in rows_by_id.items():
            payload = {
                name: v.isoformat() if isinstance(v, datetime) else v
                for name, v in row.asDict().items()
            }
            timestamp_str = payload.get("timestamp", payload.get("date_joined"))
            expected.append(
                (getattr(kind, address), ind, list(payload.items()), timestamp_str)
            )

    published = query(spark, datasets[dataset]).collect()
    parsed = [
        (destination, ind, list(json.loads(record).items()), timestamp_str)
        for destination, ind, record, timestamp_str in published
    ]
    assert_same_rows(parsed, expected)


def test_sampling_is_uniform_and_joins_matching_source_rows(spark, datasets):
    sources = source_rows(spark, datasets["odd"])
    samples = sample_posts_with_replacement(
        Dataset(spark, datasets["odd"]).sources(), draws=200 * len(sources[PIN])
    ).collect()

    assert sorted(row.draw_no for row in samples) == list(range(1, len(samples) + 1))
    assert all(
        row[kind.name] == sources[kind].get(row.ind)
        for row in samples
        for kind in KINDS
    )
    sample_counts = Counter(row.ind for row in samples)
    assert sample_counts.keys() == sources[PIN].keys()
    assert all(
        abs(count - 200) < 4 * math.sqrt(200) for count in sample_counts.values()
    )


def test_sampling_depends_on_seed_but_not_row_order(spark, datasets):
    sources = Dataset(spark, datasets["odd"]).sources()
    shuffled_sources = {kind: df.repartition(5) for kind, df in sources.items()}

    def sample_ids(tables, seed):
        return dict(
            collect_rows(
                sample_posts_with_replacement(tables, seed=seed), "draw_no", "ind"
            )
        )

    assert (
        sample_ids(sources, 1)
        == sample_ids(shuffled_sources, 1)
        != sample_ids(sources, 2)
    )


def test_bootstrap_sample_covers_about_63_percent_of_pins(spark, datasets):
    sources = source_rows(spark, datasets["sf0.01"])
    samples = publishing.aligned_random_draw(spark, datasets["sf0.01"]).collect()
    assert len(samples) == len(sources[PIN])
    assert abs(
        len({row.ind for row in samples}) - 0.632 * len(samples)
    ) <= 2 * math.sqrt(len(samples))
    for kind, column in ((PIN, "unique_id"), (GEO, "country"), (USER, "age")):
        assert all(
            row[column] == getattr(sources[kind].get(row.ind), column, None)
            for row in samples
        )


def test_sampling_raises_when_pins_table_is_empty(spark, datasets):
    with pytest.raises(ValueError, match="no pins"):
        sample_posts_with_replacement(
            Dataset(spark, datasets["empty"]).sources(), draws=1
        )


def test_batch_and_stream_paths_deliver_each_post_once_per_draw(spark, datasets):
    sources = source_rows(spark, datasets["odd"])
    sample_counts = Counter(
        row.ind
        for row in publishing.aligned_random_draw(spark, datasets["odd"]).collect()
    )
    expected = [
        (kind.name, ind, n, n, "same")
        for kind in KINDS
        for ind, n in sample_counts.items()
        if ind in sources[kind]
    ]
    assert_same_rows(publishing.publish_drawn_posts(spark, datasets["odd"]), expected)
