"""Data quality checks for the completeness, validity and consistency of delivered records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from corkboard.analytics.posts import identified, coordinate_columns
from corkboard.functions.followers import literal_follower_count
from corkboard.functions.geo import is_valid_coordinate
from corkboard.functions.text import ERROR_MARKER
from corkboard.functions.times import parse_iso_time
from corkboard.operators.joins import union_all
from corkboard.records import KINDS

MINIMUM_AGE = 18

# Parsers for the raw string columns that are converted during cleaning.
_COLUMN_PARSERS = {
    "follower_count": literal_follower_count,
    "timestamp": parse_iso_time,
    "date_joined": parse_iso_time,
}

_DIGEST_LENGTH = 64


def _count_if(name: str, condition: Column) -> Column:
    return F.count_if(condition).alias(name)


def _encode_cell_profile(col_index: int, field: StructField) -> Column:
    """Encode a cell as a struct of its column index, a short string for distinct counting, and any quality issue."""
    cell = F.col(field.name)
    issue = F.when(cell.isNull(), "null")
    if field.dataType == StringType():
        value = F.when(F.octet_length(cell) < _DIGEST_LENGTH, cell).otherwise(
            F.sha2(cell, 256)
        )
        issue = issue.when(F.trim(cell) == "", "blank").when(
            cell == ERROR_MARKER, "marker"
        )
        if field.name in _COLUMN_PARSERS:
            issue = issue.when(_COLUMN_PARSERS[field.name](cell).isNull(), "unreadable")
    else:
        # Adding zero normalizes -0.0 to 0.0, so they count as one value.
        value = (cell + 0).cast("string")
    return F.struct(
        F.lit(col_index).alias("place"), value.alias("value"), issue.alias("fault")
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count nulls, blanks, error markers, distinct values and unparseable values per string or numeric column.

    Runs in a single scan. Long values are compared by SHA-256 digest to avoid shuffling them.
    """
    cells = raw_df.select(
        F.inline(
            F.array(
                *(
                    _encode_cell_profile(*indexed_field)
                    for indexed_field in enumerate(raw_df.schema)
                )
            )
        )
    )
    value_counts = cells.groupBy("place", "value", "fault").count()
    zero_counts = raw_df.sparkSession.range(
        0, len(raw_df.columns), numPartitions=1
    ).select(F.col("id").cast("int").alias("place"), F.lit(0).alias("count"))

    def count_rows_with(issue: str) -> Column:
        return F.sum(
            F.when(F.col("fault") == issue, F.col("count")).otherwise(0)
        ).alias(f"{issue}_rows")

    column_name = F.get(F.lit(raw_df.columns), "place").alias("column_name")
    return (
        union_all([value_counts, zero_counts])
        .groupBy(column_name)
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_with("null"),
            count_rows_with("blank"),
            count_rows_with("marker"),
            F.count("value").alias("distinct_values"),
            count_rows_with("unreadable"),
        )
    )


def find_rule_violations(
    pins: DataFrame, geo: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per post (``ind``) and ``rule`` violated by at least one of its cleaned records."""
    pin_rules = {
        "no_category": F.col("category") != "",
        "bad_followers": F.col("follower_count") >= 0,
    }
    geo_rules = {
        "bad_time": F.col("timestamp").isNotNull(),
        "bad_coordinates": is_valid_coordinate(*coordinate_columns()),
    }
    user_rules = {
        "bad_age": F.col("age") >= MINIMUM_AGE,
        "bad_join_date": F.col("date_joined").isNotNull(),
    }

    def flag_violations(
        df: DataFrame, rules: Mapping[str, Column], *timestamp_cols: str
    ) -> DataFrame:
        violation_flags = [
            (~is_valid.eqNullSafe(True)).alias(rule) for rule, is_valid in rules.items()
        ]
        return identified(df).select("ind", *timestamp_cols, *violation_flags)

    flagged = union_all(
        [
            flag_violations(pins, pin_rules),
            flag_violations(geo, geo_rules, "timestamp"),
            flag_violations(users, user_rules, "date_joined"),
        ]
    )
    post_flags = flagged.groupBy("ind").agg(
        *(
            F.bool_or(rule).alias(rule)
            for rule in (*pin_rules, *geo_rules, *user_rules)
        ),
        (F.min("timestamp") < F.max("date_joined")).alias("posted_before_joining"),
    )
    return (
        post_flags.unpivot("ind", None, "rule", "is_broken")
        .filter("is_broken")
        .select("ind", "rule")
    )


def count_rows_per_post(tables: Mapping[str, DataFrame], *extra_keys: str) -> DataFrame:
    """Count each table's rows per ``ind`` (including null) and ``extra_keys``, as ``<name>_rows`` columns."""
    group_keys = ["ind", *extra_keys]
    combined = union_all(
        df.select(*group_keys, F.lit(table_index).alias("_table"))
        for table_index, df in enumerate(tables.values())
    )
    counts = [
        _count_if(f"{name}_rows", F.col("_table") == table_index)
        for table_index, name in enumerate(tables)
    ]
    return combined.groupBy(*group_keys).agg(*counts)


def key_coverage(pins: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Count posts by which of the three record kinds they have, along with the join fan-out from duplicates."""
    posts = identified(count_rows_per_post({"pin": pins, "geo": geo, "user": users}))
    row_counts = {kind.name: F.col(f"{kind.name}_rows") for kind in KINDS}
    return posts.groupBy(
        *((count > 0).alias(f"has_{name}") for name, count in row_counts.items())
    ).agg(
        F.count("*").alias("posts"),
        _count_if("repeated_posts", F.greatest(*row_counts.values()) > 1),
        *(F.sum(count).alias(f"{name}_rows") for name, count in row_counts.items()),
        *(
            F.sum(
                row_counts["pin"] * F.greatest(row_counts[right_kind], F.lit(1))
            ).alias(f"pin_{right_kind}_pairs")
            for right_kind in ("geo", "user")
        ),
    )


def conflicting_fields(records: DataFrame) -> DataFrame:
    """Count, per ``column_name``, the ``conflicting_posts`` whose cleaned records differ in that column.

    ``repeated_posts``, the number of posts with more than one record, is the upper bound. Only the minimum
    and maximum 64-bit hash of each column are shuffled, never the values.
    """
    value_cols = [name for name in records.columns if name != "ind"]

    def hash_column(name: str) -> Column:
        # Serialize arrays first: xxhash64 skips nulls, so [null, 1] and [1, null] would collide.
        return F.xxhash64(
            F.to_json(name)
            if isinstance(records.schema[name].dataType, ArrayType)
            else name
        )

    hashed = identified(records).select(
        "ind", *(hash_column(name).alias(name) for name in value_cols)
    )
    conflict_flags = hashed.groupBy("ind").agg(
        (F.count("*") > 1).alias("repeated_posts"),
        *((F.min(name) < F.max(name)).alias(name) for name in value_cols),
    )
    totals = conflict_flags.agg(
        *(F.count_if(name).alias(name) for name in ("repeated_posts", *value_cols))
    )
    by_column = totals.unpivot(
        "repeated_posts", value_cols, "column_name", "conflicting_posts"
    )
    return by_column.select("column_name", "repeated_posts", "conflicting_posts")
