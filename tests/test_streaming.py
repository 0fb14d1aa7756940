"""The streaming jobs across batches, restarts and crashes."""

from datetime import UTC, datetime, timedelta
from functools import partial

import pytest

from corkboard.analytics.quality import count_rows_per_post
from corkboard.plans import streams_sql
from corkboard.plans.common_sql import build_query
from corkboard.records import GEO, KINDS, PIN, USER
from corkboard.session import RECOMMENDED_SETTINGS, run_concurrently
from corkboard.sources import catalog
from corkboard.sources.dataset import Dataset
from corkboard.sources.plain_tables import open_table
from corkboard.sources.stream import read_connector_stream, read_file_stream
from corkboard.sources.tables import AppendTable, SnapshotTable, Table
from corkboard.streaming import (
    alerts,
    assembly,
    ingest,
    lateness,
    live_reports,
    replay,
    windows,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_cleaned_df,
    write_stream_file,
    strip_timezone,
    collect_rows,
    settings,
    table,
)

# In the middle of bursts of the odd rows, so that windows, waits and joins reach across the cuts.
BATCH_BOUNDARIES = [
    datetime(2025, 1, 20, 23, 42, tzinfo=UTC),
    datetime(2025, 1, 24, 0, 12, tzinfo=UTC),
]

FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}

LATE_GEO_SQL = build_query(
    """SELECT ind, country, coordinates, timestamp, sequence_number, arrived_at FROM streamed_geo
    WHERE (timestamp BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR) IS NOT TRUE"""
)


def make_table_reader(open_stored_table):
    return lambda spark, path: open_stored_table(spark, path).read()


def ingested_rows(spark, path):
    return count_rows_per_post(
        {
            kind.name: ingest.get_ingested_table(spark, path, kind).read()
            for kind in KINDS
        }
    )


def all_alerts(spark, path):
    watch = alerts.IncompletePostAlerts(spark, path)
    watch.close()
    return watch.alerts.read()


# Each job, how its table is read and what that should hold in the end.
JOBS = {
    ingest.ingest_all: (ingested_rows, streams_sql.STREAM_INGEST_ALL),
    ingest.divert_dead_letters: (open_table, streams_sql.STREAM_DEAD_LETTERS),
    ingest.append_pin_versions: (
        make_table_reader(AppendTable),
        streams_sql.STREAM_DEDUPE_PINS,
    ),
    ingest.upsert_users: (
        make_table_reader(ingest.latest_users_table),
        streams_sql.STREAM_UPSERT_USERS,
    ),
    windows.monitor_routes: (
        make_table_reader(windows.route_traffic_table),
        streams_sql.STREAM_ROUTE_TRAFFIC,
    ),
    windows.count_hourly_posts: (
        make_table_reader(windows.hourly_posts_table),
        streams_sql.STREAM_HOURLY_POSTS_ON_TIME,
    ),
    windows.set_aside_late_geo: (open_table, LATE_GEO_SQL),
    windows.rank_trending_tags: (
        make_table_reader(SnapshotTable),
        streams_sql.STREAM_TRENDING_TAGS,
    ),
    assembly.assemble_posts: (open_table, streams_sql.STREAM_POST_ASSEMBLY),
    alerts.alert_on_incomplete_posts: (all_alerts, streams_sql.STREAM_INCOMPLETE_POSTS),
    live_reports.follow_category_by_country: (
        make_table_reader(SnapshotTable),
        streams_sql.STREAM_CATEGORY_BY_COUNTRY,
    ),
    live_reports.follow_category_by_age_group: (
        make_table_reader(SnapshotTable),
        streams_sql.STREAM_CATEGORY_BY_AGE_GROUP,
    ),
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def after_crashes(spark, datasets, tmp_path_factory):
    """The folder with every job's table after three deliveries, with a crash right after each commit."""
    folder = tmp_path_factory.mktemp("jobs")
    data = Dataset(spark, datasets["odd"])
    options = {
        assembly.assemble_posts: {"traffic": data.stream_records(), "pins_per_task": 5},
        live_reports.follow_category_by_age_group: {"users": data.source(USER)},
    }
    commit, crashed = Table.commit, set()

    def commit_and_crash(table, write, label=None):
        commit(table, write, label)
        if label and (table.folder.path, label) not in crashed:
            crashed.add((table.folder.path, label))
            raise SimulatedCrash("simulated crash")

    def finish(records, job) -> None:
        while True:
            try:
                name = job.__name__
                job(
                    records,
                    f"{folder}/{name}",
                    f"{folder}/saved/{name}",
                    **options.get(job, {}),
                ).awaitTermination()
                return
            except Exception as error:
                if "simulated crash" not in str(error):
                    raise

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, RECOMMENDED_SETTINGS | FEW_PARTITIONS_CONF
    ):
        patch.setattr(Table, "commit", commit_and_crash)
        with pytest.raises(Exception, match="simulated crash"):
            next(
                replay.deliveries(
                    spark, data.stream_path, BATCH_BOUNDARIES, f"{folder}/replay"
                )
            )
        for records in replay.deliveries(
            spark, data.stream_path, BATCH_BOUNDARIES, f"{folder}/replay"
        ):
            run_concurrently(spark, partial(finish, records), JOBS)
    assert len(crashed) > len(JOBS)
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_neither_batches_nor_crashes_change_the_result(
    spark, datasets, after_crashes, job
):
    read, sql = JOBS[job]
    assert_matches_sql(
        read(spark, f"{after_crashes}/{job.__name__}"), sql, datasets["odd"]
    )


def test_a_large_unsorted_archive_is_replayed_in_order_across_a_crash(
    spark, datasets, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "RECORDS_PER_PARTITION", 20)
    archive = Dataset(spark, datasets["odd"]).stream_path
    table = f"{tmp_path}/table"
    starts = []

    def start(records):
        starts.append(records)
        if len(starts) == 2:
            raise SimulatedCrash
        return windows.monitor_routes(records, table, f"{tmp_path}/checkpoint")

    with pytest.raises(SimulatedCrash):
        replay.replay(spark, archive, start, folder=f"{tmp_path}/parts")
    replay.replay(spark, archive, start, folder=f"{tmp_path}/parts")

    assert len(starts) == 4
    traffic = windows.route_traffic_table(spark, table).read()
    assert_matches_sql(traffic, streams_sql.STREAM_ROUTE_TRAFFIC, datasets["odd"])


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver records, let a job with the table ``<tmp_path>/table`` work them off, and return its query."""

    def run(job, *records, checkpoint="checkpoint", **options):
        write_stream_file(tmp_path / "stream", records)
        stream = read_file_stream(spark, str(tmp_path / "stream"))
        query = job(
            stream, str(tmp_path / "table"), str(tmp_path / checkpoint), **options
        )
        query.awaitTermination()
        return query

    with settings(spark, FEW_PARTITIONS_CONF):
        yield run


def test_a_running_job_picks_up_records_as_they_come(spark, tmp_path):
    source = tmp_path / "stream"
    tables = str(tmp_path / "tables")
    write_stream_file(source, [(0, PIN.route, {"index": 1})])
    records = read_file_stream(spark, str(source))
    query = ingest.ingest_all(
        records,
        tables,
        str(tmp_path / "checkpoint"),
        start="latest",
        every="100 milliseconds",
    )
    try:
        for ind in (2, 3):
            write_stream_file(source, [(ind, PIN.route, {"index": ind})])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        ingest.get_ingested_table(spark, tables, PIN).read().select("ind"), [(2,), (3,)]
    )


def test_a_local_stream_has_a_state_store_per_core_unless_told_otherwise(spark, feed):
    def state_stores(checkpoint):
        query = feed(windows.monitor_routes, (0, PIN.route, b""), checkpoint=checkpoint)
        return query.lastProgress.stateOperators[0].numShufflePartitions

    assert state_stores("told") == 2
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert state_stores("not-told") == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_an_unknown_start_position_is_refused(feed):
    with pytest.raises(ValueError, match="earliest"):
        feed(ingest.ingest_all, start="yesterday")


def test_a_file_sink_refuses_a_new_checkpoint_rather_than_lose_records(feed):
    feed(ingest.divert_dead_letters, (0, "other", b""))
    with pytest.raises(ValueError, match="another checkpoint"):
        feed(ingest.divert_dead_letters, (1, "other", b""), checkpoint="new-checkpoint")


def test_a_catalog_table_gains_a_column_and_keeps_its_files(spark, feed):
    feed(
        ingest.ingest_kind,
        (0, PIN.route, {"index": 1, "board_name": "a"}),
        kind=PIN,
        catalog_name="growing_pins",
    )
    first_files = set(spark.table("growing_pins").inputFiles())
    assert first_files and "board_name" not in spark.table("growing_pins").columns

    wider = PIN.with_text_fields("board_name")
    feed(
        ingest.ingest_kind,
        (1, PIN.route, {"index": 2, "board_name": "b"}),
        kind=wider,
        catalog_name="growing_pins",
    )
    spark.catalog.refreshTable("growing_pins")
    assert_same_rows(
        spark.table("growing_pins").select("ind", "board_name"), [(1, None), (2, "b")]
    )
    assert first_files < set(spark.table("growing_pins").inputFiles())


def test_a_geo_record_moves_its_pins_out_of_the_null_country_however_late_it_is(
    spark, tmp_path, feed
):
    job = live_reports.follow_category_by_country
    report = SnapshotTable(spark, tmp_path / "table")
    soup = {"index": 1, "category": "soups"}
    in_ys = {"ind": 1, "country": "Ys"}
    feed(job, (0, PIN.route, soup), (1, PIN.route, soup))
    assert collect_rows(report.read()) == [(None, "soups", 2)]
    feed(job, *[(10**6, GEO.route, in_ys)] * 3)
    assert collect_rows(report.read()) == [("Ys", "soups", 6)]


def test_an_alert_is_raised_once_and_only_when_its_wait_is_over(spark, tmp_path, feed):
    job = alerts.alert_on_incomplete_posts
    raised = alerts.IncompletePostAlerts(spark, tmp_path / "table").alerts
    feed(
        job,
        (0, PIN.route, {"index": 1}),
        (0, PIN.route, {"index": 2}),
        (9, GEO.route, {"ind": 2}),
    )
    assert collect_rows(raised.read()) == []

    alert = [(1, strip_timezone(at(0)), True, False, False)]
    feed(job, (10, USER.route, {"ind": 2}), (12, GEO.route, {"ind": 1}))
    assert collect_rows(raised.read()) == alert
    feed(job, (500, PIN.route, {"index": 1}), (600, PIN.route, {"index": 2}))
    assert collect_rows(all_alerts(spark, tmp_path / "table")) == alert


def test_assembly_keeps_a_record_for_as_long_as_it_can_match(spark, tmp_path, feed):
    def others(minutes):
        return [
            (minutes, kind.route, {kind.id_field: 100 + number})
            for number, kind in enumerate(KINDS)
        ]

    job = partial(assembly.assemble_posts, disorder=timedelta(seconds=1))
    feed(job, (-10, USER.route, {"ind": 1}), (-10, GEO.route, {"ind": 2}))
    feed(job, (0, PIN.route, {"index": 1}), (0, PIN.route, {"index": 2}), *others(10))
    feed(
        job,
        (10, GEO.route, {"ind": 1}),
        (10, USER.route, {"ind": 2}),
        (10.001, GEO.route, {"ind": 1}),
    )
    assert_same_rows(
        open_table(spark, str(tmp_path / "table")).select("ind"), [(1,), (2,)]
    )


def test_assembly_lets_go_of_records_that_can_no_longer_match(spark, tmp_path, feed):
    posts = [
        (ind, kind.route, {kind.id_field: ind}) for ind in range(20) for kind in KINDS
    ]
    next_day = [
        (1470, kind.route, {kind.id_field: 100 + number})
        for number, kind in enumerate(KINDS)
    ]
    query = feed(assembly.assemble_posts, *posts, *next_day)
    assert open_table(spark, str(tmp_path / "table")).count() == 20
    assert (
        sum(join.numRowsTotal for join in query.lastProgress.stateOperators)
        == 1 + 2 * assembly.MIN_PARTS
    )


def test_a_post_that_turns_busy_after_the_start_is_shared_by_several_tasks(
    spark, tmp_path, feed
):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    feed(
        assembly.assemble_posts,
        (20, GEO.route, {"ind": 1}),
        (20, USER.route, {"ind": 1}),
    )
    feed(assembly.assemble_posts, *[(21, PIN.route, {"index": 1})] * 400)
    by_task = (
        open_table(spark, str(tmp_path / "table"))
        .groupBy("_metadata.file_name")
        .count()
    )
    sizes = [size for _, size in by_task.collect()]
    assert sum(sizes) == 400 and len(sizes) > 1


def test_a_time_far_in_the_future_does_not_make_later_records_late(
    spark, tmp_path, feed
):
    def geo(minutes, posted):
        return minutes, GEO.route, {"ind": 1, "country": "Ys", "timestamp": posted}

    feed(windows.count_hourly_posts, geo(0, "2036-01-01"), geo(0, at(60).isoformat()))
    feed(windows.count_hourly_posts, geo(1, at(-59).isoformat()))
    hours = windows.hourly_posts_table(spark, tmp_path / "table").read()
    assert_same_rows(
        hours,
        [(strip_timezone(at(-60)), "Ys", 1, 1), (strip_timezone(at(60)), "Ys", 1, 1)],
    )


def test_a_replay_of_a_grown_archive_neither_doubles_nor_skips_a_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "RECORDS_PER_PARTITION", 1)
    job = partial(
        ingest.ingest_all,
        tables=f"{tmp_path}/tables",
        checkpoint=f"{tmp_path}/checkpoint",
        kinds=[PIN],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for posts in ([1], [4, 2, 3], [], [5, 6]):
            write_stream_file(
                tmp_path / "archive",
                [(ind, PIN.route, {"index": ind}) for ind in posts],
            )
            replay.replay(spark, f"{tmp_path}/archive", job, folder=f"{tmp_path}/parts")
    stored = ingest.get_ingested_table(spark, f"{tmp_path}/tables", PIN).read()
    assert_same_rows(stored.select("ind"), [(ind,) for ind in range(1, 7)])


def test_traffic_counts_a_record_however_late_it_is(spark, tmp_path, feed):
    for minutes in (0, 3000, 3001, 1):
        feed(windows.monitor_routes, (minutes, PIN.route, b""))
    assert collect_rows(
        windows.route_traffic_table(spark, tmp_path / "table").read(), "records"
    ) == [(2,), (2,)]


@pytest.mark.parametrize(
    "job",
    [windows.count_hourly_posts, windows.rank_trending_tags, assembly.assemble_posts],
)
def test_what_is_behind_the_watermark_is_counted(spark, tmp_path, feed, job):
    for minutes in (3000, 0):
        record = {
            "ind": 1,
            "index": 1,
            "timestamp": at(minutes).isoformat(),
            "tag_list": "rye",
        }
        feed(job, *((minutes, kind.route, record) for kind in KINDS))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    (late,) = lateness.late_rows(spark, str(tmp_path / "checkpoint")).collect()
    assert late.late_rows >= 1 and late.watermark > strip_timezone(at(2000))


def test_any_record_moves_the_clock_of_the_alerts(spark, tmp_path, feed):
    job = alerts.alert_on_incomplete_posts
    raised = alerts.IncompletePostAlerts(spark, tmp_path / "table").alerts
    feed(job, (0, PIN.route, {"index": 1}))
    feed(job, (300, "other", b""), (300, GEO.route, {"country": "Ys"}))
    assert collect_rows(raised.read(), "ind") == [(1,)]


def test_the_state_of_pin_versions_has_one_row_for_each(spark, tmp_path, feed):
    for _ in range(2):
        query = feed(
            ingest.append_pin_versions,
            *((n, PIN.route, {"index": n % 3}) for n in range(600)),
        )
    assert [step.numRowsTotal for step in query.lastProgress.stateOperators] == [3]
    assert AppendTable(spark, tmp_path / "table").read().count() == 3


def create_sharded_source(spark, folder, posts, numbered: bool):
    """A source in the shape of a sharded stream service, with made-up sequence numbers of 56 digits or none."""
    rows = [
        (kind.route, b'{"%s": %d}' % (kind.id_field.encode(), ind), "4" * 56)
        for kind in KINDS
        for ind in posts
    ]
    records = table(
        spark, rows, "partitionKey string, data binary, sequence_number string"
    )
    (records if numbered else records.drop("sequence_number")).write.mode(
        "append"
    ).parquet(str(folder))
    with settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        return read_connector_stream(
            spark, "parquet", {"path": str(folder)}, {"partition_key": "partitionKey"}
        )


@pytest.mark.parametrize("numbered, table_format", [(False, "orc"), (True, "parquet")])
def test_named_tables_are_filled_once_from_keys_and_data_alone(
    spark, tmp_path, monkeypatch, numbered, table_format
):
    # Parquet stands in for a format with transactions of its own.
    monkeypatch.setattr(catalog, "FILE_FORMATS", ("orc",))
    names = {kind: f"{table_format}_{kind.name}_records" for kind in KINDS}
    archive = {
        kind: create_cleaned_df(spark, kind, [{kind.id_field: 0}]) for kind in KINDS
    }

    def run(*posts):
        records = create_sharded_source(spark, tmp_path / "shards", posts, numbered)
        options = {"table_format": table_format, "archive": archive, "start": "latest"}
        query = ingest.ingest_into_catalog(
            records, f"{tmp_path}/tables", f"{tmp_path}/saved", names, **options
        )
        query.awaitTermination()

    append = catalog.CatalogTable.append

    def crash_on_streamed_users(stored, rows, label):
        if stored.name == names[USER] and label != "archive":
            raise SimulatedCrash("simulated crash")
        append(stored, rows, label)

    run(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(catalog.CatalogTable, "append", crash_on_streamed_users)
        run(2)
    run(3)
    for name in names.values():
        assert_same_rows(
            spark.table(name).select("ind", "origin"),
            [(0, "archive"), (2, "stream"), (3, "stream")],
        )
        assert all(
            file.endswith(table_format) for file in spark.table(name).inputFiles()
        )


@pytest.mark.parametrize(
    "job, column",
    [(ingest.upsert_users, "sequence_number"), (windows.monitor_routes, "arrived_at")],
)
def test_a_job_that_needs_an_order_says_so(spark, tmp_path, job, column):
    records = create_sharded_source(spark, tmp_path / "shards", [1], numbered=True)
    with pytest.raises(Exception, match=f"this job goes by {column}"):
        job(records, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
