"""Batch pipeline queries, run on the dataset's archived topic lines."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics.posts import best_pins
from corkboard.functions.times import format_iso_time, utc_date
from corkboard.jobs import (
    compaction,
    daily,
    erasure,
    incremental,
    merge,
    quarantine,
    refresh,
)
from corkboard.operators.decoding import decode_lines, decode_stream
from corkboard.records import GEO, KINDS, PIN, USER, RecordKind
from corkboard.sources.dataset import Dataset, raw_table_name
from corkboard.sources.scratch import drop_materialized, materialize, scratch_path
from corkboard.sources.tables import SnapshotTable
from corkboard.sources.topics import (
    land_lines,
    read_all_lines,
    read_topic,
    write_topic_files,
)


def _land_and_read(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    root = scratch_path(spark, "landing")
    land_lines(
        Dataset(spark, data_dir).topic_lines().filter(F.col("topic") == kind.topic),
        root,
    )
    return read_topic(spark, root, kind)


def _split_into_two_periods(lines_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Split the landing date range in half and yield the end date and lines of each half."""
    landed_date = utc_date(F.col("landed_at"))
    start_date, end_date = (
        bound or date.today()
        for bound in lines_df.agg(F.min(landed_date), F.max(landed_date)).first()
    )
    mid_date = start_date + (end_date - start_date) // 2
    yield mid_date, lines_df.filter(landed_date <= mid_date)
    yield end_date, lines_df.filter(landed_date > mid_date)


def read_pin_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pin topic as JSON Lines files and read it back as typed raw records."""
    return _land_and_read(spark, data_dir, PIN)


def read_geo_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geo topic as JSON Lines files and read it back as typed raw records."""
    return _land_and_read(spark, data_dir, GEO)


def read_user_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user topic as JSON Lines files and read it back as typed raw records."""
    return _land_and_read(spark, data_dir, USER)


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the landed files and return its eight stored reports as one long-format table."""
    root = scratch_path(spark, "landing")
    output_dir = scratch_path(spark, "reports")
    land_lines(Dataset(spark, data_dir).topic_lines(), root)
    daily.run_daily_reports(spark, root, output_dir)
    return daily.stack_reports(daily.read_daily_reports(spark, output_dir))


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the archive in two incremental runs, then summarize daily additions to the three tables."""
    root = scratch_path(spark, "load")
    for _, lines_df in _split_into_two_periods(Dataset(spark, data_dir).topic_lines()):
        land_lines(lines_df, root, by_day=True)
        tables = incremental.load_new_files(
            spark, root, f"{root}/tables", f"{root}/checkpoint"
        )
    return incremental.summarize_loads(tables)


def refresh_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the category-by-country report in two runs and return it as of each landing date."""
    output_dir = scratch_path(spark, "refresh")
    for end_date, lines_df in _split_into_two_periods(
        Dataset(spark, data_dir).topic_lines()
    ):
        refresh.refresh_reports(lines_df, output_dir, through=end_date)
    return refresh.read_reports(spark, output_dir)


def merge_landed_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed pins into the current pins table and return it with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    path = scratch_path(spark, "pins")
    table = SnapshotTable(spark, path)
    table.replace(best_pins(dataset.pins()))
    merge.merge_landed_pins(dataset.topic_lines(), path)
    return table.read()


def quarantine_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that the batch job would skip or read without a post id, and return them with the reason."""
    lines_df = Dataset(spark, data_dir).topic_lines()
    result = quarantine.quarantine_lines(lines_df, scratch_path(spark, "screened"))
    return result.quarantined.select(
        "topic", "partition_no", "line_offset", "reason", "line"
    )


def release_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and diff two report releases: archive only, then archive plus landed lines with later year ranges."""
    dataset = Dataset(spark, data_dir)
    root = scratch_path(spark, "landing")
    output_dir = scratch_path(spark, "reports")
    archive = {kind: dataset.raw(kind) for kind in KINDS}
    later_years = {"post_years": (2021, 2025), "join_years": (2018, 2023)}
    daily.publish_reports(spark, output_dir, archive=archive, label="archive")
    land_lines(dataset.topic_lines(), root)
    daily.publish_reports(
        spark,
        output_dir,
        topics_root=root,
        archive=archive,
        label="with-landed",
        **later_years,
    )
    return daily.compare_reports(
        *(daily.read_daily_reports(spark, output_dir, release) for release in (1, 2))
    )


def compact_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topics as hourly files, compact them by day and return every line with its file."""
    root = scratch_path(spark, "landing")
    hour = F.translate(
        F.substring_index(format_iso_time(F.col("landed_at")), ":", 1), "T", "-"
    )
    write_topic_files(Dataset(spark, data_dir).topic_lines(), root, hour)
    return read_all_lines(
        spark, compaction.compact_topics(spark, root, scratch_path(spark, "compacted"))
    )


def erase_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase posts by minors from materialized copies of five tables; return per-post row counts before and after."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.topic_lines()
    records_df = dataset.stream_records()
    sources = {raw_table_name(kind): dataset.raw(kind) for kind in KINDS} | {
        "topic_lines": lines_df,
        "stream_records": records_df,
    }
    copies = {name: materialize(df) for name, df in sources.items()}
    ids_df = erasure.find_posts_by_minors(
        dataset.users(), decode_lines(lines_df, USER), decode_stream(records_df, USER)
    )
    audit_df = erasure.erase_posts(ids_df, copies, scratch_path(spark, "erased"))
    for copy_df in copies.values():
        drop_materialized(copy_df)
    return audit_df
