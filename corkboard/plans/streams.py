"""Plans that run the streaming jobs over the dataset's archived stream records and return the stored output.

Most jobs are order-independent and stream the archive files directly. For jobs that depend on arrival time,
the archive is replayed in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.quality import count_rows_per_post
from corkboard.operators.cleaning import clean
from corkboard.operators.joins import union_all
from corkboard.records import GEO, KINDS, PIN, USER
from corkboard.sources.catalog import LOAD_COLUMN
from corkboard.sources.dataset import Dataset
from corkboard.sources.plain_tables import open_table
from corkboard.sources.scratch import scratch_path
from corkboard.sources.stream import to_stream_records, read_file_stream
from corkboard.sources.tables import AppendTable, SnapshotTable
from corkboard.streaming import alerts, assembly, ingest, live_reports, windows
from corkboard.streaming.replay import replay


def _create_job_paths(spark: SparkSession) -> dict[str, str]:
    return {
        purpose: scratch_path(spark, purpose) for purpose in ("table", "checkpoint")
    }


def _run_job(
    job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str, **options
) -> str:
    """Stream the archive through ``job`` and return the path of its output table."""
    job_paths = _create_job_paths(spark)
    job(
        read_file_stream(spark, Dataset(spark, data_dir).stream_path),
        **job_paths,
        **options,
    ).awaitTermination()
    return job_paths["table"]


def _replay_job(
    job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str, **options
) -> str:
    """Replay the archive through ``job`` in arrival order and return the path of its output table."""
    job_paths = _create_job_paths(spark)
    replay(
        spark,
        Dataset(spark, data_dir).stream_path,
        partial(job, **job_paths, **options),
    )
    return job_paths["table"]


def stream_pins_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaned pin records from the stream into an append-only table."""
    return open_table(spark, _run_job(ingest.ingest_kind, spark, data_dir, kind=PIN))


def stream_geo_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaned geo records from the stream into an append-only table."""
    return open_table(spark, _run_job(ingest.ingest_kind, spark, data_dir, kind=GEO))


def stream_users_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaned user records from the stream into an append-only table."""
    return open_table(spark, _run_job(ingest.ingest_kind, spark, data_dir, kind=USER))


def stream_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pin, geo and user tables in one pass over the stream and return their row counts per post."""
    tables_root = scratch_path(spark, "tables")
    checkpoint_path = scratch_path(spark, "checkpoint")
    ingest.ingest_folder(
        spark, Dataset(spark, data_dir).stream_path, tables_root, checkpoint_path
    ).awaitTermination()
    return count_rows_per_post(
        {
            kind.name: ingest.get_ingested_table(spark, tables_root, kind).read(
                "ind bigint"
            )
            for kind in KINDS
        }
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three catalog tables from the archive, then append from a stream of partition keys and payloads."""
    dataset = Dataset(spark, data_dir)
    run_id = uuid4().hex
    source_df = read_file_stream(spark, dataset.stream_path).select(
        F.col("partition_key").alias("partitionKey"), "data"
    )
    records_df = to_stream_records(source_df, {"partition_key": "partitionKey"})
    table_names = {kind: f"{kind.name}_records_{run_id}" for kind in KINDS}
    archive_dfs = {kind: clean(dataset.raw(kind), kind) for kind in KINDS}
    ingest.ingest_into_catalog(
        records_df, *_create_job_paths(spark).values(), table_names, archive=archive_dfs
    ).awaitTermination()
    stored_df = union_all(
        spark.table(name).withColumn("kind", F.lit(kind.name))
        for kind, name in table_names.items()
    )
    return stored_df.select(
        "kind", "origin", *stored_df.drop("kind", "origin", LOAD_COLUMN).columns
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that are unroutable, unparseable or missing a post id to the dead-letter table."""
    return open_table(spark, _run_job(ingest.divert_dead_letters, spark, data_dir))


def stream_dedupe_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed pins so that each version of a pin is stored once."""
    return AppendTable(
        spark, _run_job(ingest.append_pin_versions, spark, data_dir)
    ).read()


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed user records, keeping the latest record for each post."""
    return ingest.latest_users_table(
        spark, _run_job(ingest.upsert_users, spark, data_dir)
    ).read()


def stream_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stream records and bytes per route and hour."""
    return windows.route_traffic_table(
        spark, _replay_job(windows.monitor_routes, spark, data_dir)
    ).read()


def stream_hourly_posts_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per country and event-time hour, writing records that aren't on time to a separate table."""
    counts_paths = _create_job_paths(spark)
    late_paths = _create_job_paths(spark)
    replay(
        spark,
        Dataset(spark, data_dir).stream_path,
        partial(windows.count_hourly_posts, **counts_paths),
        partial(windows.set_aside_late_geo, **late_paths),
    )
    return windows.hourly_posts_table(spark, counts_paths["table"]).read()


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most used tags in 24-hour windows that slide every six hours."""
    return SnapshotTable(
        spark, _replay_job(windows.rank_trending_tags, spark, data_dir)
    ).read()


def stream_post_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pin to its post's geo and user records that arrive within ten minutes of it."""
    traffic_df = Dataset(spark, data_dir).stream_records()
    return open_table(
        spark, _replay_job(assembly.assemble_posts, spark, data_dir, traffic=traffic_df)
    )


def stream_incomplete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each post whose three records haven't all arrived within ten minutes."""
    monitor = alerts.IncompletePostAlerts(
        spark, _replay_job(alerts.alert_on_incomplete_posts, spark, data_dir)
    )
    monitor.close()
    return monitor.alerts.read()


def stream_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live category-by-country report, joining pins and geo records with no limit on lateness."""
    return SnapshotTable(
        spark, _run_job(live_reports.follow_category_by_country, spark, data_dir)
    ).read()


def stream_category_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live category-by-age report, looking up each streamed pin's user in the source table."""
    users_df = Dataset(spark, data_dir).source(USER)
    return SnapshotTable(
        spark,
        _run_job(
            live_reports.follow_category_by_age_group, spark, data_dir, users=users_df
        ),
    ).read()
