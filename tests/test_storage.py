"""Tests for table storage, topic directories and scratch space."""

from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from corkboard.analytics.report_changes import LEDGER_SCHEMA, Ledger
from corkboard.records import GEO, PIN
from corkboard.sources import scratch
from corkboard.sources.folders import Folder
from corkboard.sources.plain_tables import read_years, write_by_year
from corkboard.sources.releases import ReleaseStore
from corkboard.sources.tables import AppendTable, SnapshotTable, UpsertTable
from corkboard.sources.topics import land_lines, read_topic
from tests.support import (
    assert_same_rows,
    create_cleaned_df,
    get_executed_plan,
    create_topic_lines_df,
    collect_rows,
    table,
)


def test_append_is_idempotent_per_label_and_readable_as_plain_parquet(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path)
    for start, label in ((0, "first"), (10, "second"), (20, "first")):
        append_table.append(spark.range(start, start + 2), label)
    for stored_df in (
        append_table.read(),
        spark.read.parquet(str(tmp_path)).select("id"),
    ):
        assert_same_rows(stored_df, [(0,), (1,), (10,), (11,)])


def test_append_supports_adding_a_column(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path)
    append_table.append(spark.range(1))
    append_table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert_same_rows(append_table.read(), [(0, None), (1, "new")])


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, tmp_path)
    snapshot_table.replace(spark.range(1))

    def write_and_fail(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError):
        snapshot_table.commit(write_and_fail, "retried")
    assert collect_rows(snapshot_table.read()) == [(0,)]
    snapshot_table.replace(
        snapshot_table.read().select((F.col("id") + 1).alias("id")), "retried"
    )
    assert collect_rows(snapshot_table.read()) == [(1,)]
    assert snapshot_table.superseded() == [snapshot_table.commits()[0].path]


def test_upsert_keeps_highest_version_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "FOLDED_COMMITS", 4)
    upsert_table = UpsertTable(spark, tmp_path, keys=["key"], version="version")
    for row in [
        ("a", 5, "kept"),
        (None, 1, "old"),
        ("a", 4, "late"),
        ("b", 1, "only"),
        (None, 2, None),
    ]:
        upsert_table.upsert(table(spark, [row], "key string, version int, note string"))
    assert_same_rows(
        upsert_table.read(), [("a", 5, "kept"), ("b", 1, "only"), (None, 2, None)]
    )
    assert len(upsert_table.superseded()) == 3


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the path of every ``Folder`` created in the driver process."""
    paths, original_init = [], Folder.__init__

    def tracking_init(folder, spark, path):
        paths.append(str(path))
        original_init(folder, spark, path)

    monkeypatch.setattr(Folder, "__init__", tracking_init)
    return paths


def test_reads_and_writes_do_not_scan_full_commit_history(spark, tmp_path, opened):
    for commit_number in range(1, 20_001):
        (tmp_path / f"commit={commit_number:010d}").mkdir()
    upsert_table = UpsertTable(spark, tmp_path, keys=["id"], version="version")
    upsert_table.upsert(spark.range(1).withColumn("version", F.lit(1)), "next")
    assert len(opened) < 150 and len(upsert_table.current()) == 21
    assert upsert_table.has("next") and upsert_table.last_number() == 20_001


def test_table_is_readable_after_removing_superseded_commits(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, tmp_path / "table")
    for row_count in range(1, 4):
        snapshot_table.replace(spark.range(row_count))
    for path in map(Path, snapshot_table.superseded()):
        path.rename(tmp_path / path.name)
    assert snapshot_table.last_number() == snapshot_table.read().count() == 3


def test_ledger_compacts_entries_and_pushes_down_shard_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Ledger, "FOLDED_COMMITS", 2)
    ledger = Ledger(spark, tmp_path)
    entries_df = table(
        spark, [(ind, True, "soups", 0, 1) for ind in range(5)], LEDGER_SCHEMA
    )
    for _ in range(5):
        ledger.add(entries_df)
    matched_df = ledger.entries_beside(entries_df.filter("ind = 3"))
    assert_same_rows(matched_df.select("ind", "copies"), [(3, 4), (3, 1)])
    assert "EqualTo(shard," in get_executed_plan(matched_df)


def test_publish_needs_no_rename_and_is_idempotent_per_label(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "rename_to")
    releases = ReleaseStore(spark, tmp_path)
    for row_count, label in ((1, "2025/01-a"), (2, "b"), (3, "2025/01-a")):
        releases.publish({"numbers": spark.range(row_count)}, label)
    assert [
        releases.read(release_number)["numbers"].count()
        for release_number in (1, 2, None)
    ] == [1, 2, 2]


def test_land_lines_writes_files_without_per_file_driver_calls(spark, tmp_path, opened):
    land_lines(
        create_topic_lines_df(
            spark, [(day, GEO.topic, {"ind": day}) for day in range(300)]
        ),
        str(tmp_path),
        by_day=True,
    )
    assert len(list(tmp_path.rglob("*.json"))) == 300 and len(opened) < 10


def test_stored_result_deletes_intermediate_files_and_keeps_input_and_result(spark):
    intermediate_files = []

    @scratch.stored_result
    def duplicate_rows(df):
        intermediate_df = scratch.materialize(df)
        intermediate_files.extend(
            Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.union(intermediate_df)

    input_df = scratch.materialize(spark.range(3))
    assert duplicate_rows(input_df).count() == 6 and input_df.count() == 3
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_missing_table_reads_as_empty_with_schema_and_raises_without(spark, tmp_path):
    missing_table = AppendTable(spark, tmp_path / "missing")
    assert missing_table.read("id bigint").collect() == []
    with pytest.raises(FileNotFoundError):
        missing_table.read()


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_year_partitioned_table_preserves_values_and_prunes_partitions(
    spark, tmp_path, table_format
):
    timestamps = ["2017-12-31T23:59:59.999999", "2018-01-01T00:00:00.000001", None]
    geo_df = create_cleaned_df(
        spark,
        GEO,
        [
            {"timestamp": timestamp, "country": "", "longitude": 1.5}
            for timestamp in timestamps
        ],
    )
    path = str(tmp_path / "geo")
    write_by_year(geo_df, "timestamp", path, table_format)
    stored_df = read_years(spark, path, (2018, 2022), table_format)
    assert stored_df.collect() == geo_df.collect()[1:2]
    assert "PartitionFilters: [isnotnull(utc_year" in get_executed_plan(stored_df)


def test_read_years_is_empty_when_all_timestamps_are_null(spark, tmp_path):
    path = str(tmp_path / "geo")
    write_by_year(create_cleaned_df(spark, GEO, [{"ind": 1}]), "timestamp", path)
    assert read_years(spark, path, (2018, 2022)).collect() == []


def test_read_topic_reads_only_json_files_in_first_partition(spark, tmp_path):
    files = [
        "partition=0/a.json",
        "partition=0/b.json",
        "partition=0/c.json.tmp",
        "partition=1/d.json",
    ]
    for ind, name in enumerate(files):
        file = tmp_path / "topics" / GEO.topic / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b'{"ind": %d}\r\n\r\n' % ind)
    assert_same_rows(read_topic(spark, str(tmp_path), GEO).select("ind"), [(0,), (1,)])


def test_multiline_payload_round_trips_as_one_record(spark, tmp_path):
    land_lines(
        create_topic_lines_df(spark, [(0, GEO.topic, '{\r\n"ind": 1\n}')]),
        str(tmp_path),
    )
    assert collect_rows(read_topic(spark, str(tmp_path), GEO), "ind") == [(1,)]


def test_land_lines_prevents_path_traversal_in_topic_names(spark, tmp_path):
    # Synthetic topic names that try to escape the topics directory.
    lines_df = create_topic_lines_df(
        spark,
        [
            (0, topic, {"index": 1})
            for topic in ("..", "../../elsewhere", "", PIN.topic)
        ],
    )
    root = tmp_path / "root"
    land_lines(lines_df, str(root))
    assert {file.parents[2] for file in tmp_path.rglob("*.json")} == {root / "topics"}
    assert collect_rows(read_topic(spark, str(root), PIN), "index") == [(1,)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_own_folders", {})
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "rows")
