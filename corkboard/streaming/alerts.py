"""Alerting on posts that are missing one of their three records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.posts import identified
from corkboard.functions.times import to_microseconds
from corkboard.operators.decoding import with_post_ids
from corkboard.records import KINDS
from corkboard.sources.stream import require_non_null
from corkboard.sources.tables import AppendTable, SnapshotTable
from corkboard.streaming.assembly import MAX_WAIT
from corkboard.streaming.repeats import is_first_seen, with_batch_time
from corkboard.streaming.sinks import for_each_batch


class IncompletePostAlerts:
    """Emits one alert per post whose three records have not all arrived within ``wait`` of the first.

    Spark's state store keeps each post's first arrival time per record kind indefinitely, because a record
    resent years later must not restart the timeout. The few incomplete posts still pending are stored in
    ``<folder>/waiting`` and move to ``<folder>/alerts`` once stream time is ``grace`` past their deadline.
    """

    _ARRIVALS = tuple(f"{kind.name}_at" for kind in KINDS)
    _WAITING_SCHEMA = ", ".join(
        ["ind bigint", *(f"{name} timestamp_ltz" for name in _ARRIVALS)]
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait: timedelta = MAX_WAIT,
        grace: timedelta = timedelta(minutes=1),
    ):
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self.waiting = SnapshotTable(spark, f"{folder}/waiting")
        self.wait = wait
        self.grace = grace

    def start(
        self, records: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the monitoring query. ``records`` must be ordered by arrival time."""
        # Records without a valid post id are kept as a single group because they also advance stream time.
        arrivals = with_batch_time(
            with_post_ids(require_non_null(records, "arrived_at"), keep=["arrived_at"])
        )
        posts = arrivals.groupBy("ind").agg(
            *(
                F.min(F.when(F.col("kind") == kind.name, F.col("arrived_at"))).alias(
                    name
                )
                for kind, name in zip(KINDS, self._ARRIVALS)
            ),
            F.max(F.unix_micros("arrived_at")).alias("latest"),
            # A post's timeout starts only in the first batch that contains it.
            is_first_seen().alias("is_open"),
        )
        return for_each_batch(
            posts, checkpoint, self._advance, output_mode="update", every=every
        )

    def close(self) -> None:
        """Flush all pending posts as alerts. Call this after the stream has ended and the query has stopped."""
        for snapshot in self.waiting.current():
            posts = self.waiting.read(self._WAITING_SCHEMA)
            self._settle(posts, F.lit(True), f"close-{snapshot.number}")

    def _advance(self, updated_posts: DataFrame, label: str) -> None:
        """Merge a batch's updates into the pending posts, using the latest arrival as the current stream time."""
        stream_time = updated_posts.agg(F.max("latest")).first()[0]
        pending_posts = self.waiting.read(self._WAITING_SCHEMA).withColumn(
            "is_open", F.lit(True)
        )
        posts = (
            identified(updated_posts.drop("latest"))
            .unionByName(pending_posts)
            .groupBy("ind")
            .agg(
                *(F.min(name).alias(name) for name in self._ARRIVALS),
                F.bool_or("is_open").alias("is_open"),
            )
        )
        incomplete_posts = posts.filter(
            F.col("is_open") & ~F.least(*self._came_in_time())
        ).drop("is_open")
        is_expired = self._deadline() + to_microseconds(self.grace) < F.lit(stream_time)
        self._settle(incomplete_posts, is_expired.eqNullSafe(True), label)

    def _settle(
        self, incomplete_posts: DataFrame, is_expired: Column, label: str
    ) -> None:
        # Write alerts first, so a retry after a failure between the writes still sees the previous pending posts.
        first_arrived_at = F.least(*self._ARRIVALS).alias("first_arrived_at")
        self.alerts.append(
            incomplete_posts.filter(is_expired).select(
                "ind", first_arrived_at, *self._came_in_time()
            ),
            label,
        )
        self.waiting.replace(incomplete_posts.filter(~is_expired), label)

    def _deadline(self) -> Column:
        return F.unix_micros(F.least(*self._ARRIVALS)) + to_microseconds(self.wait)

    def _came_in_time(self) -> list[Column]:
        return [
            (F.unix_micros(name) <= self._deadline())
            .eqNullSafe(True)
            .alias(f"has_{kind.name}")
            for kind, name in zip(KINDS, self._ARRIVALS)
        ]


def alert_on_incomplete_posts(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start ``IncompletePostAlerts`` in the directory ``table`` with the default timeout."""
    return IncompletePostAlerts(records.sparkSession, table).start(
        records, checkpoint, every
    )
