"""Incrementally maintained reports. After each micro-batch they match the batch report over all records so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.pairs import pin_user_pairs, summed_over_posts
from corkboard.analytics.report_changes import (
    Ledger,
    compute_count_deltas,
    build_ledger_entries,
)
from corkboard.operators.decoding import decode_stream
from corkboard.records import GEO, PIN
from corkboard.sources.scratch import drop_materialized, materialize
from corkboard.sources.tables import SnapshotTable
from corkboard.streaming.sinks import for_each_batch


def _add_counts(report: SnapshotTable, deltas: DataFrame, label: str) -> None:
    *key_cols, count_col = deltas.columns
    totals = (
        deltas.unionByName(report.read(deltas.schema))
        .groupBy(*key_cols)
        .agg(F.sum(count_col).alias(count_col))
    )
    report.replace(totals.filter(F.col(count_col) > 0), label)


def follow_category_by_country(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the category-by-country report in the snapshot table at ``table``.

    A matching geo record can arrive arbitrarily late, which moves its post's pins out of the null country.
    A stream-stream join can neither wait indefinitely nor retract rows, so the job keeps a ledger of counts at
    ``<table>/_ledger`` and computes each batch's deltas from the entries for the posts in that batch.
    """
    spark = records.sparkSession
    report = SnapshotTable(spark, table)
    ledger = Ledger(spark, f"{table}/_ledger")

    def update_report(batch_df: DataFrame, label: str) -> None:
        pins, geo = (
            decode_stream(batch_df, kind, keep=[F.lit(0).alias("period")])
            for kind in (PIN, GEO)
        )
        new_entries = materialize(build_ledger_entries(pins, geo))
        deltas = compute_count_deltas(ledger.entries_beside(new_entries), new_entries)
        # Write the report first, so a retry after a failure between the writes sees the ledger without this batch.
        _add_counts(
            report,
            deltas.select(
                "country", "category", F.col("change").alias("category_count")
            ),
            label,
        )
        ledger.add(new_entries, label)
        drop_materialized(new_entries)

    pin_and_geo_records = records.filter(
        F.col("partition_key").isin(PIN.route, GEO.route)
    ).select("partition_key", "data")
    return for_each_batch(pin_and_geo_records, checkpoint, update_report, every=every)


def follow_category_by_age_group(
    records: DataFrame,
    table: str,
    checkpoint: str,
    users: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the category-by-age report in the snapshot table at ``table``, with ages from the static ``users``.

    Each micro-batch reuses the batch report's join, which pre-aggregates pins; a stream-static join
    would send all duplicates of a pin to one task.
    """
    report = SnapshotTable(records.sparkSession, table)

    def update_report(pins: DataFrame, label: str) -> None:
        matched_users = users.join(pins.select("ind").distinct(), "ind", "left_semi")
        counts = summed_over_posts(
            pin_user_pairs(pins, matched_users, "category", "age_group")
        )
        _add_counts(report, counts.withColumnRenamed("pairs", "category_count"), label)

    return for_each_batch(
        decode_stream(records, PIN).select("ind", "category"),
        checkpoint,
        update_report,
        every=every,
    )
