"""Erase posts from raw records, landed lines and stream records, and produce a row-count audit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from corkboard.analytics.posts import identified
from corkboard.operators.decoding import with_declared_id
from corkboard.operators.joins import HotKeys, split_by_key, union_all
from corkboard.records import PIN
from corkboard.session import default_setting
from corkboard.sources.releases import ReleaseStore
from corkboard.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Inclusive age range of users whose posts must not be retained.
MINOR_AGE_RANGE = (1, 17)

_AUDIT_KEYS = ("table_name", "ind")
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def find_posts_by_minors(*user_dfs: DataFrame) -> DataFrame:
    """Return the ``ind`` of every post with an underage user record, even if its other records disagree."""
    return union_all(
        identified(df).filter(F.col("age").between(*MINOR_AGE_RANGE)).select("ind")
        for df in user_dfs
    )


def _key_by_post_id(df: DataFrame) -> DataFrame:
    """Wrap each raw record, topic line or stream record in a ``row`` struct and extract its ``ind``."""
    wrapped_df = df.select(F.struct("*").alias("row"))
    for payload_column in {"line", "data"}.intersection(df.columns):
        return with_declared_id(wrapped_df, F.col("row")[payload_column].cast("string"))
    return wrapped_df.withColumn(
        "ind", F.col("row")[PIN.id_field if PIN.id_field in df.columns else "ind"]
    )


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables`` with ``table_name`` and ``ind`` columns. Rows of the n-th table go in a ``row_<n>`` struct."""
    return union_all(
        _key_by_post_id(df).select(
            F.lit(name).alias("table_name"), "ind", F.col("row").alias(f"row_{index}")
        )
        for index, (name, df) in enumerate(tables.items())
    )


def _materialize_erasure_candidates(unioned_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Materialize the rows that may match ``ids``. Matches are flagged ``is_erased`` and keep only their keys."""
    candidates_df, _ = split_by_key(unioned_df, "ind", ids)
    candidates_df = materialize(
        candidates_df.withColumn("number", F.monotonically_increasing_id())
    )
    joined_df = HotKeys.of(candidates_df, ["ind"]).join(
        candidates_df, ids.withColumn("is_erased", F.lit(True)), "left"
    )
    masked_columns = [
        F.when(F.isnull("is_erased"), F.col(column)).alias(column)
        for column in unioned_df.drop(*_AUDIT_KEYS).columns
    ]
    flagged_df = materialize(
        joined_df.select(*_AUDIT_KEYS, "is_erased", *masked_columns)
    )
    drop_materialized(candidates_df)
    return flagged_df


def _exclude_erased_rows(
    tables: Mapping[str, DataFrame], ids: DataFrame, flagged_df: DataFrame
) -> dict[str, DataFrame]:
    """Return each table's rows that cannot match ``ids``, plus its false-positive candidates from ``flagged_df``."""
    retained_tables = {}
    for index, (name, df) in enumerate(tables.items()):
        _, unmatched_df = split_by_key(_key_by_post_id(df), "ind", ids)
        false_positives_df = flagged_df.filter(
            (F.col("table_name") == name) & F.isnull("is_erased")
        )
        retained_tables[name] = unmatched_df.select("row.*").union(
            false_positives_df.select(f"row_{index}.*")
        )
    return retained_tables


def _build_erasure_audit(df: DataFrame) -> DataFrame:
    counts = F.count_if("is_before").alias("rows_before"), F.count_if("is_after").alias(
        "rows_after"
    )
    return df.groupBy(*_AUDIT_KEYS).agg(*counts)


def _row_count_checksum(row_count: Column) -> Column:
    """Return an aggregate checksum that changes if the ``row_count`` of any post in any table changes."""
    return F.sum(F.xxhash64(*_AUDIT_KEYS).cast("decimal(19)") * row_count)


@stored_result
def erase_posts(
    ids: DataFrame, tables: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Publish ``tables`` as a single release at ``output``, excluding posts whose ``ind`` is in ``ids``.

    Returns an audit with ``rows_before`` and ``rows_after`` per ``table_name`` and ``ind``. ``rows_after`` is counted
    from the published release. ``rows_before`` is that count plus the erased rows, verified against an input checksum.
    On a mismatch the input tables are recounted, so the audit shows which posts lost or gained rows.

    Lines and records are matched on their declared id, regardless of topic or route; rows without one are retained.
    The input tables are never modified, so a failed run loses no data. Their owner deletes them after approving
    the audit.
    """
    spark = ids.sparkSession
    ids = materialize(identified(ids).select("ind").distinct())
    input_df = _union_tables(tables)
    input_observation = Observation()
    flagged_df = _materialize_erasure_candidates(
        input_df.observe(
            input_observation, _row_count_checksum(F.lit(1)).alias("checksum")
        ),
        ids,
    )
    release_store = ReleaseStore(spark, output)
    release_store.publish(_exclude_erased_rows(tables, ids, flagged_df))

    retained_df = _union_tables(release_store.read()).select(
        *_AUDIT_KEYS, F.lit(True).alias("is_after")
    )
    erased_df = flagged_df.filter("is_erased").select(*_AUDIT_KEYS)
    counts_df = _build_erasure_audit(
        union_all([retained_df, erased_df]).withColumn("is_before", F.lit(True))
    )
    # AQE coalesces partitions by byte size, and these rows are so narrow that each task would get too many groups.
    with default_setting(spark, _COALESCE_PARTITIONS_CONF, "false"):
        audit_df, audit_metrics = materialize_with_metrics(
            counts_df, checksum=_row_count_checksum(F.col("rows_before"))
        )
    if audit_metrics == input_observation.get:
        return audit_df
    return _build_erasure_audit(
        union_all(
            [retained_df, input_df.select(*_AUDIT_KEYS, F.lit(True).alias("is_before"))]
        )
    )
