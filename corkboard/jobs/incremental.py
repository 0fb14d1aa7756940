"""Daily incremental load of newly landed topic files into the cleaned pin, geo and user tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corkboard.operators.cleaning import clean
from corkboard.operators.joins import union_all
from corkboard.records import KINDS, RecordKind
from corkboard.session import run_concurrently
from corkboard.sources.topics import read_topic_stream
from corkboard.streaming.sinks import append_stream


def load_new_files(
    spark: SparkSession, topics_root: str, tables: str, checkpoint: str
) -> dict[RecordKind, DataFrame]:
    """Append unprocessed topic files to ``<tables>/<kind>`` and return the three tables.

    Each topic is read as a file stream that stops once it has caught up. The checkpoint tracks processed
    files, so one run backfills any number of missed days and retries are idempotent. The tables are
    partitioned by ``load_date``.
    """

    def load_topic(kind: RecordKind) -> DataFrame:
        cleaned_df = clean(read_topic_stream(spark, topics_root, kind), kind)
        table_path = f"{tables}/{kind.name}"
        append_stream(
            cleaned_df,
            table_path,
            f"{checkpoint}/{kind.name}",
            partition_by=["load_date"],
        ).awaitTermination()
        return spark.read.schema(cleaned_df.schema).parquet(table_path)

    return dict(zip(KINDS, run_concurrently(spark, load_topic, KINDS)))


def summarize_loads(tables: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Return the rows added, first-seen posts and cumulative row count per ``load_date`` and ``kind``."""
    loaded_df = union_all(
        df.select(F.lit(kind.name).alias("kind"), "ind", "load_date")
        for kind, df in tables.items()
    )
    rows_added_df = loaded_df.groupBy("load_date", "kind").agg(
        F.count("*").alias("rows_added")
    )
    first_seen_df = loaded_df.groupBy("kind", "ind").agg(
        F.min("load_date").alias("load_date")
    )
    new_posts_df = first_seen_df.groupBy("load_date", "kind").agg(
        F.count("ind").alias("new_posts")
    )
    daily_df = rows_added_df.join(new_posts_df, ["load_date", "kind"], "left").fillna(
        {"new_posts": 0}
    )
    return daily_df.withColumn(
        "total_rows",
        F.sum("rows_added").over(Window.partitionBy("kind").orderBy("load_date")),
    )
