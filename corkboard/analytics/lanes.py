"""Completeness, schema conformance and latency checks for the batch and streaming pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corkboard.analytics.posts import identified
from corkboard.analytics.quality import count_rows_per_post
from corkboard.functions.text import fingerprint
from corkboard.functions.times import to_microseconds
from corkboard.operators.decoding import extract_stream_post_ids, with_json_fields
from corkboard.operators.joins import union_all
from corkboard.records import KINDS, RecordKind

TablesByKind = Mapping[RecordKind, DataFrame]

# Default lag thresholds reported by ``arrival_lag``.
LAG_THRESHOLDS = (
    timedelta(seconds=1),
    timedelta(seconds=10),
    timedelta(minutes=1),
    timedelta(minutes=10),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
)

# Maps Spark type names to JSON types; any unlisted type is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def reconcile_batch_and_stream(batch: TablesByKind, stream: TablesByKind) -> DataFrame:
    """Count cleaned batch and stream rows per kind and post, and report whether their distinct rows match."""

    def count_versions(kind: RecordKind) -> DataFrame:
        fields = [field for field in batch[kind].schema if field.name != "ind"]
        text_hash = fingerprint(
            *(field.name for field in fields if field.dataType == StringType())
        )
        non_string_cols = [
            field.name for field in fields if field.dataType != StringType()
        ]
        pipelines = {"batch": batch[kind], "stream": stream[kind]}
        hashed = {
            name: identified(df).withColumn("text", text_hash)
            for name, df in pipelines.items()
        }
        versions = count_rows_per_post(hashed, "text", *non_string_cols)
        return versions.select(
            F.lit(kind.name).alias("kind"), "ind", "batch_rows", "stream_rows"
        )

    batch_rows = F.sum("batch_rows")
    stream_rows = F.sum("stream_rows")
    status = (
        F.when(stream_rows == 0, "batch_only")
        .when(batch_rows == 0, "stream_only")
        .when(F.min(F.least("batch_rows", "stream_rows")) > 0, "same")
        .otherwise("different")
    )
    by_post = union_all(map(count_versions, batch)).groupBy("kind", "ind")
    return by_post.agg(
        batch_rows.alias("batch_rows"),
        stream_rows.alias("stream_rows"),
        status.alias("status"),
    )


def audit_deliveries(
    sources: TablesByKind, pipelines: Mapping[str, DataFrame]
) -> DataFrame:
    """Count missing, once-delivered and duplicated source rows, and unmatched deliveries, per pipeline and kind.

    ``pipelines`` maps each pipeline name to a DataFrame with the ``kind`` and ``ind`` of its deliveries.
    """
    expected = union_all(
        df.select(F.lit(kind.name).alias("kind"), F.col(kind.id_field).alias("ind"))
        for kind, df in sources.items()
    )
    row_counts = count_rows_per_post({"source": expected, **pipelines}, "kind")
    # Add a placeholder row with null counts per kind, so that a kind with no records is still reported.
    kinds = F.explode(F.lit([kind.name for kind in sources])).alias("kind")
    row_counts = union_all(
        [row_counts, row_counts.sparkSession.range(0, 1, numPartitions=1).select(kinds)]
    )

    by_pipeline = row_counts.withColumnsRenamed(
        {f"{name}_rows": name for name in pipelines}
    ).unpivot(["kind", "ind", "source_rows"], list(pipelines), "lane", "deliveries")
    in_source = F.col("source_rows") > 0
    deliveries = F.col("deliveries")

    def sum_deliveries_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, deliveries)), F.lit(0)).alias(name)

    return by_pipeline.groupBy("lane", "kind").agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(in_source & (deliveries == 0)).alias("missing"),
        F.count_if(in_source & (deliveries == 1)).alias("delivered_once"),
        F.count_if(in_source & (deliveries > 1)).alias("repeated"),
        sum_deliveries_if("unknown_deliveries", ~in_source & F.col("ind").isNotNull()),
        sum_deliveries_if("idless_deliveries", F.col("ind").isNull()),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile archived JSON lines by topic, field and JSON type.

    Reports the line count, the first and last landing times, and whether the schema declares the field.
    """
    field_values = with_json_fields(lines, F.col("line")).select(
        "topic", "landed_at", F.explode("fields").alias("field", "value")
    )
    spark_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for entry in _JSON_TYPES.items() for name in entry)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.coalesce(spark_type, F.lit("VOID"))),
        F.lit("number"),
    )
    field_stats = field_values.groupBy(
        "topic", "field", json_type.alias("json_type")
    ).agg(
        F.count("*").alias("line_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    in_schema = [
        (F.col("topic") == kind.topic) & F.col("field").isin(kind.schema.names)
        for kind in KINDS
    ]
    return field_stats.withColumn("declared", F.greatest(*in_schema))


def arrival_lag(
    records: DataFrame, thresholds: Sequence[timedelta] = LAG_THRESHOLDS
) -> DataFrame:
    """Count, per kind and threshold, the streamed ``posts`` whose record of that kind arrives within the threshold.

    Lag is measured from the post's first record of any kind, and ``share`` is the fraction of all streamed posts.
    The kind ``all`` requires all three records, so it shows how many posts would be complete after that wait.
    """
    arrivals = identified(
        extract_stream_post_ids(records, keep=[F.unix_micros("arrived_at").alias("at")])
    )
    kind_names = [kind.name for kind in KINDS]
    first_arrivals = arrivals.groupBy("ind").agg(
        *(
            F.min(F.when(F.col("kind") == name, F.col("at"))).alias(name)
            for name in kind_names
        ),
        F.min("at").alias("first"),
    )

    def count_within(
        threshold: timedelta, kind: str, required_kinds: Sequence[str]
    ) -> Column:
        is_on_time = F.lit(True)
        for name in required_kinds:
            is_on_time &= F.col(name) - F.col("first") <= to_microseconds(threshold)
        wait_seconds = F.lit(int(threshold.total_seconds())).alias("wait_seconds")
        return F.struct(
            F.lit(kind).alias("kind"),
            wait_seconds,
            F.count_if(is_on_time).alias("posts"),
        )

    required_by_kind = {name: [name] for name in kind_names} | {"all": kind_names}
    counts = F.array(
        *(
            count_within(threshold, *entry)
            for entry in required_by_kind.items()
            for threshold in thresholds
        )
    )
    totals = first_arrivals.agg(
        counts.alias("counts"), F.count("*").alias("streamed")
    ).select(F.inline("counts"), "streamed")
    return totals.select(
        "kind",
        "wait_seconds",
        "posts",
        F.try_divide("posts", "streamed").alias("share"),
    )
