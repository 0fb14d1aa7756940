"""End-to-end CLI tests, from the source tables through the batch and streaming pipelines."""

import pytest
from pyspark.sql import functions as F

from corkboard.cli import main
from corkboard.jobs.daily import read_daily_reports, stack_reports
from corkboard.jobs.refresh import read_reports
from corkboard.plans import landing_sql, discover_queries, reports_sql, streams_sql
from corkboard.records import KINDS, PIN
from corkboard.session import RECOMMENDED_SETTINGS
from corkboard.sources.dataset import Dataset
from corkboard.sources.tables import SnapshotTable
from corkboard.streaming.alerts import IncompletePostAlerts
from corkboard.streaming.ingest import get_ingested_table
from corkboard.streaming.windows import route_traffic_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_stream_file,
    settings,
)


@pytest.fixture
def run(spark, datasets, tmp_path):
    """Yield a CLI runner that expands ``{data}`` to the edge-case dataset and ``{out}`` to an empty directory."""
    with settings(spark, RECOMMENDED_SETTINGS):
        yield lambda command: main(
            [arg.format(data=datasets["odd"], out=tmp_path) for arg in command.split()]
        )


def test_list_shows_every_query(capsys):
    main(["list"])
    assert capsys.readouterr().out.splitlines()[::2] == list(discover_queries())


def test_query_prints_or_writes_result(spark, datasets, tmp_path, run, capsys):
    run("query users_joined_by_year --data {data}")
    assert "number_users_joined" in capsys.readouterr().out
    run("query users_joined_by_year --data {data} --output {out}/result --format orc")
    assert_matches_sql(
        spark.read.orc(f"{tmp_path}/result"),
        reports_sql.USERS_JOINED_BY_YEAR,
        datasets["odd"],
    )


def test_batch_and_streaming_produce_same_tables_and_reports(
    spark, tmp_path, run, caplog
):
    run("publish --data {data} --draws 60 --topics {out}/landed --stream {out}/stream")
    run("load --topics {out}/landed --tables {out}/loaded --checkpoint {out}/load")
    run(
        "ingest --source {out}/stream --tables {out}/streamed --checkpoint {out}/ingest"
    )
    run("daily-reports --topics {out}/landed --output {out}/reports")

    for kind in KINDS:
        loaded_df = spark.read.parquet(f"{tmp_path}/loaded/{kind.name}").drop(
            "load_date"
        )
        assert_same_rows(
            get_ingested_table(spark, f"{tmp_path}/streamed", kind).read(), loaded_df
        )
    assert get_ingested_table(spark, f"{tmp_path}/streamed", PIN).read().count() == 60
    by_country_df = read_daily_reports(spark, f"{tmp_path}/reports")[
        "category_by_country"
    ]
    assert by_country_df.agg(F.sum("category_count")).first()[0] > 60
    assert "read 60 pin records, 60 with a post id" in caplog.messages

    expected_rows = stack_reports(
        read_daily_reports(spark, f"{tmp_path}/reports")
    ).collect()
    for tables_dir in ("loaded", "streamed"):
        run(
            f"daily-reports --tables {tmp_path}/{tables_dir} --output {tmp_path}/from-{tables_dir}"
        )
        assert_same_rows(
            stack_reports(read_daily_reports(spark, f"{tmp_path}/from-{tables_dir}")),
            expected_rows,
        )


def test_ingest_evolves_pin_schema_and_rerun_is_idempotent(spark, tmp_path, run):
    ingest_command = "ingest --source {out}/stream --tables {out}/tables --checkpoint {out}/checkpoint"
    write_stream_file(
        tmp_path / "stream", [(0, PIN.route, {"index": 1, "board_name": "Soups"})]
    )
    run(ingest_command)
    write_stream_file(
        tmp_path / "stream", [(1, PIN.route, {"index": 2, "board_name": "Kites"})]
    )
    for _ in range(2):
        run(f"{ingest_command} --pin-field board_name")
    pins_df = get_ingested_table(spark, f"{tmp_path}/tables", PIN).read()
    assert_same_rows(pins_df.select("ind", "board_name"), [(1, None), (2, "Kites")])


def test_refresh_merge_and_quarantine_process_topic_lines(
    spark, datasets, tmp_path, run
):
    run(
        "refresh --lines {data}/topic_lines.parquet --output {out}/daily --through 2025-02-01"
    )
    run("merge-pins --lines {data}/topic_lines.parquet --table {out}/pins")
    run("quarantine --lines {data}/topic_lines.parquet --output {out}/screened")

    refreshed_df = read_reports(spark, f"{tmp_path}/daily")
    assert_matches_sql(
        refreshed_df, landing_sql.REFRESH_CATEGORY_BY_COUNTRY, datasets["odd"]
    )
    assert_same_rows(
        SnapshotTable(spark, tmp_path / "pins").read().select("action").distinct(),
        [("inserted",)],
    )
    verdicts_df = (
        SnapshotTable(spark, tmp_path / "screened").read().select("verdict").distinct()
    )
    assert_same_rows(verdicts_df, [("accepted",), ("quarantined",)])


def test_stream_job_replays_archive(spark, datasets, tmp_path, run):
    run(
        "stream category-by-age-group --users {data}/source_users.parquet --replay {data}/stream_records.parquet"
        " --table {out}/report --checkpoint {out}/checkpoint"
    )
    report_df = SnapshotTable(spark, tmp_path / "report").read()
    assert_matches_sql(
        report_df, streams_sql.STREAM_CATEGORY_BY_AGE_GROUP, datasets["odd"]
    )


def test_end_of_replay_flushes_pending_posts(spark, datasets, tmp_path, run):
    run(
        "stream incomplete-posts --replay {data}/stream_records.parquet --table {out}/watch --checkpoint {out}/saved"
    )
    alert_job = IncompletePostAlerts(spark, f"{tmp_path}/watch")
    assert alert_job.waiting.read().isEmpty()
    assert_matches_sql(
        alert_job.alerts.read(), streams_sql.STREAM_INCOMPLETE_POSTS, datasets["odd"]
    )


def test_ingest_kind_writes_orc_catalog_table(spark, datasets, run):
    run(
        "ingest-kind pin --source {data}/stream_records.parquet --table {out}/pins --checkpoint {out}/checkpoint"
        " --format orc --catalog-name orc_pins"
    )
    assert_matches_sql(
        spark.table("orc_pins"), streams_sql.STREAM_PINS_TO_TABLE, datasets["odd"]
    )


def test_connector_supports_column_mapping(spark, datasets, tmp_path, run):
    records_df = Dataset(spark, datasets["odd"]).stream_records()
    records_df.toDF("offset", "key", "value", "arrived_at").write.orc(
        f"{tmp_path}/broker"
    )
    with settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        run(
            "stream dead-letters --connector orc --option path={out}/broker --table {out}/dead --checkpoint {out}/saved"
            " --column sequence_number=offset --column partition_key=key --column data=value"
        )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/dead"),
        streams_sql.STREAM_DEAD_LETTERS,
        datasets["odd"],
    )


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("query nonsense --data d", "no query"),
        ("publish --data d", "--topics, --stream or both"),
        ("--conf spark.master list", "KEY=VALUE"),
        ("ingest --replay a --every 1s --tables t --checkpoint c", "no --every"),
        (
            "stream category-by-age-group --source s --table t --checkpoint c",
            "needs --users",
        ),
        (
            "stream late-geo --traffic a --source s --table t --checkpoint c",
            "only assembled-posts",
        ),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit):
        main(line.split())
    assert complaint in capsys.readouterr().err


def test_ingest_loads_archive_and_stream_into_catalog_tables(spark, datasets, run):
    run(
        "ingest --source {data}/stream_records.parquet --tables {out}/tables --checkpoint {out}/checkpoint"
        " --names all_pins all_geo all_users --archive {data}"
    )
    streamed_users_df = (
        spark.table("all_users").filter("origin = 'stream'").drop("origin", "load_id")
    )
    assert_matches_sql(
        streamed_users_df, streams_sql.STREAM_USERS_TO_TABLE, datasets["odd"]
    )
    assert (
        spark.table("all_pins").filter("origin = 'archive'").count()
        == Dataset(spark, datasets["odd"]).pins().count()
    )


def test_windowed_job_counts_all_resent_records(spark, datasets, tmp_path, run):
    run(
        "resend --data {data} --stream {data}/stream_records.parquet --output {out}/resent"
    )
    run(
        "stream route-traffic --source {out}/resent --table {out}/traffic --checkpoint {out}/checkpoint"
    )
    record_count = (
        route_traffic_table(spark, f"{tmp_path}/traffic")
        .read()
        .agg(F.sum("records"))
        .first()[0]
    )
    assert record_count == spark.read.parquet(f"{tmp_path}/resent").count() > 0


def test_daily_reports_read_compacted_topics_and_filter_by_year(
    spark, tmp_path, run, capsys
):
    run("publish --data {data} --topics {out}/landed")
    run("compact --topics {out}/landed --output {out}/compacted")
    run(
        f"daily-reports --topics {capsys.readouterr().out.strip()} --output {{out}}/reports --post-years 1900 1901"
    )
    reports_by_name = read_daily_reports(spark, f"{tmp_path}/reports")
    assert (
        reports_by_name["category_by_year"].isEmpty()
        and not reports_by_name["category_by_country"].isEmpty()
    )
