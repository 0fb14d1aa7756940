"""Upsert newly landed pins into the table of current pins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.posts import identified
from corkboard.operators.cleaning import PIN_COLUMNS
from corkboard.operators.decoding import decode_lines
from corkboard.operators.joins import split_by_key
from corkboard.operators.ranking import max_row_per_key
from corkboard.records import PIN
from corkboard.sources.scratch import drop_materialized, materialize
from corkboard.sources.tables import SnapshotTable


def upsert_pins(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert full rows by ``ind``, which must be unique in both inputs, and record the outcome in ``action``.

    Only rows that may match a change are shuffled; the rest bypass the join.
    """
    candidates_df, unmatched_df = split_by_key(
        current_df.select(*PIN_COLUMNS), "ind", changes_df
    )

    def wrap_in_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("ind", F.struct(*PIN_COLUMNS).alias(alias))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined_df = wrap_in_struct(candidates_df, "old").join(
        wrap_in_struct(changes_df, "new"), "ind", "full"
    )
    merged_df = joined_df.select(
        F.coalesce(new, old).alias("pin"), action.alias("action")
    ).select("pin.*", "action")
    return merged_df.unionByName(unmatched_df.withColumn("action", F.lit("kept")))


def merge_landed_pins(lines_df: DataFrame, table_path: str) -> None:
    """Upsert the latest pin per post from the topic lines into the snapshot table at ``table_path``.

    The result is committed as a new snapshot, so a failed merge leaves the previous snapshot in place.
    """
    decoded_df = identified(decode_lines(lines_df, PIN, keep=["line_offset"]))
    changes_df = materialize(
        max_row_per_key(decoded_df, ["ind"], ["line_offset"]).drop("line_offset")
    )
    pins_table = SnapshotTable(lines_df.sparkSession, table_path)
    pins_table.replace(upsert_pins(pins_table.read(changes_df.schema), changes_df))
    drop_materialized(changes_df)
