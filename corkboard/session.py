"""SparkSession setup and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Serializes concurrent stream startup so that one thread can't unset a config another still needs.
_stream_start_lock = RLock()

# These only affect performance and memory usage; results are the same without them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Some streaming queries keep state for every post, which doesn't fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static configs that must be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job compiles more classes than the default codegen cache size of 100, and with artifact
    # isolation each streaming query would compile its own copies.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "corkboard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` take precedence, and cluster configs override the recommended ones."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions the session uses for shuffles and streaming state."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set the config ``key`` to ``value``, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def state_sized_to_machine(spark: SparkSession) -> Iterator[None]:
    """In local mode, default to one shuffle partition per core for streams started in this context.

    AQE doesn't coalesce state store partitions, so Spark's default would commit 200 of them per micro-batch.
    """
    if not is_local(spark):
        yield
        return
    with _stream_start_lock, default_setting(
        spark, _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        yield


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
