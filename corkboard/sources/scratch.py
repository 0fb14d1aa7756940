"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from corkboard.session import default_setting, is_local
from corkboard.sources.folders import Folder

# Scratch directories, keyed by (application ID, checkpoint root).
_own_folders: dict[tuple[str, str], str] = {}

# The path of each materialized table, and the intermediate tables created by the current ``stored_result`` call.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corkboard-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, in a folder that lasts as long as the application."""
    root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _own_folders:
        _own_folders[cache_key] = Folder(spark, root).create_temporary("corkboard").path
    return f"{_own_folders[cache_key]}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage like ``checkpoint()``, but also preserves column pruning and gives the optimizer
    accurate size statistics. A checkpoint propagates estimates, whose errors compound across iterations.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _working_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect global aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def drop_materialized(table: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize``. No-op for any other DataFrame."""
    if table in _materialized_paths:
        Folder(table.sparkSession, _materialized_paths.pop(table)).remove()


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step DataFrame transformation so that only its materialized result remains on disk.

    Shuffle files are cleaned up after each step, and intermediate tables are dropped once the result is written.
    """

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        intermediate_tables, result = [], None
        token = _working_tables.set(intermediate_tables)
        try:
            with default_setting(spark, _FREE_SHUFFLE_FILES, "true"):
                output_df = build(*args, **kwargs)
                result = (
                    output_df
                    if output_df in _materialized_paths
                    else materialize(output_df)
                )
        finally:
            _working_tables.reset(token)
            for table in intermediate_tables:
                if table is result:
                    _working_tables.get([]).append(table)
                else:
                    drop_materialized(table)
        return result

    return wrapper
