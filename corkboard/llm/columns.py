"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.joins import split_by_key


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def version() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id`` but different text."""
    return F.hash(F.coalesce(F.col("text").cast("string"), F.lit("")))


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def look_up(
    df: DataFrame, content: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` on id and ``content``, adding its value as column ``name`` (null if unmatched).

    ``lookup_df`` must be unique on id and content, and have three columns: the id (named as in ``df``), the content
    and the value. The id comparison is null-safe. Rows whose id is definitely absent from it skip the shuffle.
    """
    key = lookup_df.columns[0]
    candidate_df, unmatched_df = split_by_key(df, key, lookup_df)
    right_key = unique_column_name(df, "key_0")
    right_content = unique_column_name(df, "key_1")
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)),
        content == F.col(right_content),
    ]
    joined_df = candidate_df.join(
        lookup_df.toDF(right_key, right_content, name), join_conditions, "left"
    ).drop(right_key, right_content)
    return joined_df.union(unmatched_df.withColumn(name, F.lit(None)))
