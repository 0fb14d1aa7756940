"""Command-line interface with one subcommand per job, for use from a scheduler or ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.reports import JOIN_YEARS, POST_YEARS
from corkboard.jobs import (
    compaction,
    daily,
    erasure,
    incremental,
    merge,
    publish,
    quarantine,
    refresh,
)
from corkboard.operators.cleaning import clean
from corkboard.operators.sampling import SEED
from corkboard.plans import discover_queries
from corkboard.records import GEO, KINDS, PIN, TOPIC_LINE_SCHEMA, USER, RecordKind
from corkboard.session import build_session
from corkboard.sources.dataset import Dataset
from corkboard.sources.stream import (
    read_connector_stream,
    read_file_stream,
    read_records,
)
from corkboard.streaming import alerts, assembly, ingest, live_reports, windows
from corkboard.streaming.replay import replay

# Each job takes a streaming DataFrame of records, a table, a checkpoint location and a trigger interval.
STREAM_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "dead-letters": ingest.divert_dead_letters,
    "pin-versions": ingest.append_pin_versions,
    "latest-users": ingest.upsert_users,
    "route-traffic": windows.monitor_routes,
    "hourly-posts": windows.count_hourly_posts,
    "late-geo": windows.set_aside_late_geo,
    "trending-tags": windows.rank_trending_tags,
    "assembled-posts": assembly.assemble_posts,
    "incomplete-posts": alerts.alert_on_incomplete_posts,
    "category-by-country": live_reports.follow_category_by_country,
    "category-by-age-group": live_reports.follow_category_by_age_group,
}


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a dataset folder, and show its first rows or write them all."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=40)


def _run_daily_reports(spark: SparkSession, args: Namespace) -> None:
    """Release the eight standard reports, from the landed topics or from cleaned tables."""
    options = {
        "label": args.label,
        "post_years": tuple(args.post_years),
        "join_years": tuple(args.join_years),
    }
    if args.topics:
        daily.run_daily_reports(
            spark,
            args.topics,
            args.output,
            archive=_read_archive(spark, args),
            **options,
        )
    else:
        daily.run_reports_from_tables(spark, args.tables, args.output, **options)


def _read_archive(spark: SparkSession, args: Namespace) -> dict[RecordKind, DataFrame]:
    return (
        {kind: Dataset(spark, args.archive).raw(kind) for kind in KINDS}
        if args.archive
        else {}
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the landed topics into a few large files per day, and print the root of the copy."""
    print(compaction.compact_topics(spark, args.topics, args.output, args.target_bytes))


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Publish tables of records or lines without a list of posts, and write an account of their rows."""
    tables = {name: spark.read.parquet(path) for name, path in args.table}
    erasure.erase_posts(
        spark.read.parquet(args.ids), tables, args.output
    ).write.parquet(args.account)


def _run_resend(spark: SparkSession, args: Namespace) -> None:
    """Continue a folder of stream records with the rows of a dataset's source tables that it lacks."""
    publish.resend_missing(
        Dataset(spark, args.data).sources(),
        read_records(spark, args.stream),
        args.output,
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Append the topic files that no earlier run loaded to the pin, geo and user tables."""
    incremental.load_new_files(spark, args.topics, args.tables, args.checkpoint)


def _read_topic_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(TOPIC_LINE_SCHEMA).parquet(args.lines)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Extend the daily category-by-country reports from a table of topic lines."""
    refresh.refresh_reports(_read_topic_lines(spark, args), args.output, args.through)


def _run_merge_pins(spark: SparkSession, args: Namespace) -> None:
    """Upsert the pins in a table of topic lines into the table of current pins."""
    merge.merge_landed_pins(_read_topic_lines(spark, args), args.table)


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a table of topic lines into accepted and quarantined ones."""
    quarantine.quarantine_lines(_read_topic_lines(spark, args), args.output)


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Send a dataset's source tables, or posts drawn from them, to topics, to a stream folder or to both."""
    sources = Dataset(spark, args.data).sources()
    if args.draws is not None:
        sources = publish.sample_source_rows(sources, args.draws, args.seed)
    if args.topics:
        publish.publish_to_topics(sources, args.topics)
    if args.stream:
        publish.publish_to_stream(sources, args.stream)


def _run_streaming_query(
    spark: SparkSession,
    args: Namespace,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    if args.replay:
        replay(spark, args.replay, start_query, folder=f"{args.checkpoint}/replay")
    elif args.connector:
        start_query(
            read_connector_stream(
                spark, args.connector, dict(args.option), dict(args.column)
            )
        ).awaitTermination()
    else:
        start_query(read_file_stream(spark, args.source)).awaitTermination()


def _get_record_kinds(args: Namespace) -> dict[str, RecordKind]:
    return {
        kind.name: kind for kind in (PIN.with_text_fields(*args.pin_field), GEO, USER)
    }


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Route, parse and clean the record stream into the pin, geo and user tables."""
    kinds = list(_get_record_kinds(args).values())
    options = {
        "tables": args.tables,
        "checkpoint": args.checkpoint,
        "start": args.start,
        "every": args.every,
    }
    if args.names:
        archive = {
            kind: clean(raw_df, kind)
            for kind, raw_df in zip(kinds, _read_archive(spark, args).values())
        }
        catalog_options = {
            "names": dict(zip(kinds, args.names)),
            "table_format": args.format or "parquet",
            "archive": archive,
        }
        _run_streaming_query(
            spark,
            args,
            partial(ingest.ingest_into_catalog, **catalog_options, **options),
        )
    else:
        _run_streaming_query(
            spark, args, partial(ingest.ingest_all, kinds=kinds, **options)
        )


def _run_ingest_kind(spark: SparkSession, args: Namespace) -> None:
    """Append one kind's cleaned stream records to a table in any format, which may have a catalog name."""
    sink_options = {
        "table": args.table,
        "table_format": args.format,
        "catalog_name": args.catalog_name,
        "every": args.every,
    }
    _run_streaming_query(
        spark,
        args,
        partial(
            ingest.ingest_kind,
            kind=_get_record_kinds(args)[args.kind],
            checkpoint=args.checkpoint,
            **sink_options,
        ),
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep one derived table up to date from the record stream."""
    options = {"table": args.table, "checkpoint": args.checkpoint, "every": args.every}
    if args.users:
        options["users"] = spark.read.parquet(args.users)
    if args.traffic:
        options["traffic"] = read_records(spark, args.traffic)
    _run_streaming_query(spark, args, partial(STREAM_JOBS[args.job], **options))
    if args.replay and args.job == "incomplete-posts":
        alerts.IncompletePostAlerts(spark, args.table).close()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_stream_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="PATH", help="a folder in which files of records appear"
    )
    source_group.add_argument(
        "--connector",
        metavar="FORMAT",
        help="a streaming source of the cluster, such as kafka",
    )
    source_group.add_argument(
        "--replay",
        metavar="PATH",
        help="an archive of records, to feed in order of arrival",
    )
    _add_key_value_option(parser, "--option", "an option of the connector")
    _add_key_value_option(
        parser,
        "--column",
        "the connector's name for a record column, such as data=value",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '30 seconds'",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "corkboard", description="Batch and streaming jobs for social-posting data."
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    query_parser = add_command("query", _run_query, "--data")
    query_parser.add_argument("name", help="one of those that 'corkboard list' shows")
    query_parser.add_argument(
        "--output", metavar="PATH", help="a new folder to write the result to"
    )
    query_parser.add_argument("--format", default="parquet", help="the format to write")
    query_parser.add_argument(
        "--rows", type=int, default=20, help="the number of rows to show"
    )

    reports_parser = add_command("daily-reports", _run_daily_reports, "--output")
    reports_parser.add_argument(
        "--archive",
        metavar="PATH",
        help="a dataset folder whose raw records count as well",
    )
    reports_parser.add_argument(
        "--label",
        help="a name for the release, such as its date, that is published only once",
    )
    for flag, years in (("--post-years", POST_YEARS), ("--join-years", JOIN_YEARS)):
        reports_parser.add_argument(
            flag, type=int, nargs=2, default=years, metavar=("FIRST", "LAST")
        )
    report_input_group = reports_parser.add_mutually_exclusive_group(required=True)
    report_input_group.add_argument(
        "--topics", metavar="PATH", help="the folder that holds topics/"
    )
    report_input_group.add_argument(
        "--tables", metavar="PATH", help="the tables of 'load' or 'ingest'"
    )

    add_command("load", _run_load, "--topics", "--tables", "--checkpoint")
    add_command("merge-pins", _run_merge_pins, "--lines", "--table")
    add_command("quarantine", _run_quarantine, "--lines", "--output")
    add_command("resend", _run_resend, "--data", "--stream", "--output")
    compact_parser = add_command("compact", _run_compact, "--topics", "--output")
    compact_parser.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    _add_key_value_option(
        add_command("erase", _run_erase, "--ids", "--output", "--account"),
        "--table",
        "a table's name and path",
    )
    refresh_parser = add_command("refresh", _run_refresh, "--lines", "--output")
    refresh_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last complete UTC day",
    )

    publish_parser = add_command("publish", _run_publish, "--data")
    publish_parser.add_argument("--topics", metavar="PATH")
    publish_parser.add_argument("--stream", metavar="PATH")
    publish_parser.add_argument(
        "--draws", type=int, help="send this many posts, drawn with replacement"
    )
    publish_parser.add_argument("--seed", type=int, default=SEED)

    ingest_parser = add_command("ingest", _run_ingest, "--tables", "--checkpoint")
    ingest_parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="for a new checkpoint",
    )
    ingest_parser.add_argument(
        "--names",
        nargs=3,
        metavar=("PIN", "GEO", "USER"),
        help="fill these catalog tables",
    )
    ingest_parser.add_argument(
        "--format", help="the format of the catalog tables, such as delta"
    )
    ingest_parser.add_argument(
        "--archive",
        metavar="PATH",
        help="a dataset folder to load into the catalog tables first",
    )
    ingest_kind_parser = add_command(
        "ingest-kind", _run_ingest_kind, "--table", "--checkpoint"
    )
    ingest_kind_parser.add_argument("kind", choices=[kind.name for kind in KINDS])
    ingest_kind_parser.add_argument(
        "--format",
        default="parquet",
        help="a table format of the cluster, such as delta",
    )
    ingest_kind_parser.add_argument(
        "--catalog-name", metavar="NAME", help="register the table under this name"
    )
    for subparser in (ingest_parser, ingest_kind_parser):
        subparser.add_argument(
            "--pin-field",
            action="append",
            default=[],
            metavar="NAME",
            help="a new text field of pins",
        )
        _add_stream_source_options(subparser)

    stream_parser = add_command("stream", _run_stream, "--table", "--checkpoint")
    stream_parser.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help=", ".join(STREAM_JOBS)
    )
    stream_parser.add_argument(
        "--users",
        metavar="PATH",
        help="for category-by-age-group: a table with ind and age",
    )
    stream_parser.add_argument(
        "--traffic",
        metavar="PATH",
        help="for assembled-posts: records to find busy posts in",
    )
    _add_stream_source_options(stream_parser)
    return parser


def _find_argument_conflict(args: Namespace) -> str | None:
    """Return an error message if the combination of arguments is invalid, otherwise None."""
    if args.command == "query" and args.name not in discover_queries():
        return f"there is no query {args.name!r}; see 'corkboard list'"
    if args.command == "publish" and not (args.topics or args.stream):
        return "publish needs --topics, --stream or both"
    if (
        args.command in ("ingest", "ingest-kind", "stream")
        and args.replay
        and args.every
    ):
        return "a replay stops at the end of its archive, so it takes no --every"
    if args.command == "ingest" and (args.format or args.archive) and not args.names:
        return "--format and --archive are for catalog tables, so they need --names"
    if args.command == "daily-reports" and args.archive and args.tables:
        return "--archive goes with --topics"
    if args.command == "erase" and not args.table:
        return "erase needs at least one --table"
    if args.command == "stream" and bool(args.users) != (
        args.job == "category-by-age-group"
    ):
        return "category-by-age-group needs --users, and no other job takes it"
    if args.command == "stream" and args.traffic and args.job != "assembled-posts":
        return "only assembled-posts takes --traffic"
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if conflict := _find_argument_conflict(args):
        parser.error(conflict)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("corkboard").setLevel(logging.INFO)
        args.run(build_session(f"corkboard {args.command}", dict(args.conf)), args)
