"""Incremental refresh of the daily category-by-country report from newly landed lines.

The job's folder holds three tables: ``entries`` (each run's counts), ``reports`` (derived from those counts)
and ``ledger`` (the cumulative counts). A run appends to them in that order, labelling each commit with its last
date, so the next run can complete one that failed partway through.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corkboard.analytics.report_changes import (
    LEDGER_SCHEMA,
    Ledger,
    compute_count_deltas,
    build_ledger_entries,
)
from corkboard.functions.times import utc_date
from corkboard.operators.decoding import decode_lines
from corkboard.operators.joins import union_all
from corkboard.records import GEO, PIN
from corkboard.sources.tables import AppendTable

_REPORT_SCHEMA = "as_of date, country string, category string, category_count bigint"


def refresh_reports(lines: DataFrame, folder: str, through: date) -> None:
    """Write a report for each new landing date up to and including ``through``, which must be a completed day.

    All pending days are processed in a single pass, and only their lines are parsed.
    """
    spark = lines.sparkSession
    entries = AppendTable(spark, f"{folder}/entries")
    reports = AppendTable(spark, f"{folder}/reports")
    ledger = Ledger(spark, f"{folder}/ledger")
    _append_pending_ledger_entries(entries, lines, through)

    for commit in entries.commits(after=ledger.last_number()):
        new_entries = entries.read_commits([commit], LEDGER_SCHEMA)
        label = entries.label_of(commit)
        if not reports.has(label):
            reports.append(
                _roll_reports_forward(
                    _get_latest_reports(reports),
                    ledger.entries_beside(new_entries),
                    new_entries,
                ),
                label,
            )
        ledger.add(new_entries, label)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored reports, with columns ``as_of``, ``country``, ``category`` and ``category_count``."""
    return AppendTable(spark, f"{folder}/reports").read(_REPORT_SCHEMA)


def _end_of_day(day: date) -> Column:
    return F.lit(f"{day + timedelta(days=1)}T00:00:00Z").cast("timestamp_ltz")


def _get_latest_reports(reports: AppendTable) -> DataFrame:
    """Return the reports from the latest non-empty commit, or an empty DataFrame if there is none."""
    commit_dfs = (
        reports.read_commits([commit], _REPORT_SCHEMA)
        for commit in reversed(reports.commits())
    )
    return next(
        (df for df in commit_dfs if not df.isEmpty()),
        reports.read_commits([], _REPORT_SCHEMA),
    )


def _append_pending_ledger_entries(
    entries: AppendTable, lines: DataFrame, through: date
) -> None:
    is_pending = F.col("landed_at") < _end_of_day(through)
    for last_commit in entries.commits()[-1:]:
        last_processed_date = date.fromisoformat(entries.label_of(last_commit))
        if last_processed_date >= through:
            return
        is_pending &= F.col("landed_at") >= _end_of_day(last_processed_date)
    period_cols = [F.unix_date(utc_date(F.col("landed_at"))).alias("period")]
    pins, geo = (
        decode_lines(lines.filter(is_pending), record_type, keep=period_cols)
        for record_type in (PIN, GEO)
    )
    entries.append(build_ledger_entries(pins, geo), through.isoformat())


def _roll_reports_forward(
    stored_reports: DataFrame, prior_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Apply count deltas to the latest stored report, producing a report for each day that has new entries."""
    # Safe to collect: there is only one row per day in the run.
    days = [day for (day,) in new_entries.select("period").distinct().collect()]
    if not days:
        return stored_reports.limit(0)

    stored_reports = stored_reports.withColumn("period", F.unix_date("as_of"))
    last_report = stored_reports.filter(
        F.col("period") == F.lit(stored_reports.agg(F.max("period")).first()[0])
    )
    opening_counts = last_report.select(
        "period", "country", "category", F.col("category_count").alias("change")
    )

    window = Window.partitionBy("country", "category").orderBy("period")
    running_counts = union_all(
        [opening_counts, compute_count_deltas(prior_entries, new_entries)]
    ).withColumns(
        {
            "category_count": F.sum("change").over(window),
            "until": F.lead("period", default=max(days) + 1).over(window),
        }
    )
    daily_counts = running_counts.withColumn(
        "day", F.explode(F.sequence("period", F.col("until") - 1))
    )
    return daily_counts.filter(
        F.col("day").isin(days) & (F.col("category_count") > 0)
    ).select(
        F.date_from_unix_date("day").alias("as_of"),
        "country",
        "category",
        "category_count",
    )
