"""Metrics for late rows dropped by a watermark."""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from corkboard.sources.tables import AppendTable

_log = logging.getLogger(__name__)


def _table(spark: SparkSession, checkpoint: str) -> AppendTable:
    return AppendTable(spark, f"{checkpoint}/late_rows")


class _LateRowListener(StreamingQueryListener):
    """Records late rows for one query run. It is registered before the query starts, so it must wait for the run id."""

    def __init__(self, table: AppendTable):
        self.table = table
        self.run_id = None
        self.started = Event()

    def _is_watched(self, run_id) -> bool:
        return self.started.wait() and str(run_id) == self.run_id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped and self._is_watched(progress.runId):
            _log.warning(
                "%d rows came too late; see %s", num_dropped, self.table.folder.path
            )
            watermark = (
                F.lit(progress.eventTime["watermark"])
                .cast("timestamp_ltz")
                .alias("watermark")
            )
            metrics_df = self.table.spark.range(1).select(
                watermark, F.lit(num_dropped).cast("bigint").alias("late_rows")
            )
            self.table.append(metrics_df, f"batch-{progress.batchId}")

    def onQueryTerminated(self, event) -> None:
        if self._is_watched(event.runId):
            self.table.spark.streams.removeListener(self)


def start_with_late_row_metrics(
    spark: SparkSession, checkpoint: str, start_query: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Start a query, then log and store the number of rows the watermark drops in each batch."""
    listener = _LateRowListener(_table(spark, checkpoint))
    spark.streams.addListener(listener)
    try:
        query = start_query()
        listener.run_id = query.runId
        return query
    except BaseException:
        spark.streams.removeListener(listener)
        raise
    finally:
        listener.started.set()


def late_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``watermark`` and ``late_rows`` count of each batch that dropped late rows.

    Spark counts rows at the stateful operator, where a window's records may already be aggregated into one row.
    If rows were dropped, replay that period from the archive or increase the job's ``disorder`` (watermark delay).
    """
    return _table(spark, checkpoint).read("watermark timestamp_ltz, late_rows bigint")
