"""Read and write path-based tables in any format available on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_year

YEAR_PARTITION = "utc_year"


def open_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path``, merging the schemas of all its files."""
    return spark.read.format(table_format).option("mergeSchema", True).load(path)


def write_by_year(
    df: DataFrame, time_column: str, path: str, table_format: str = "parquet"
) -> None:
    """Write a new table partitioned by the UTC year of ``time_column``."""
    writer = df.withColumn(YEAR_PARTITION, utc_year(F.col(time_column))).write.format(
        table_format
    )
    # A partitioned write of an empty DataFrame produces no files, so readers couldn't infer the schema.
    writer.save(path, partitionBy=None if df.isEmpty() else YEAR_PARTITION)


def read_years(
    spark: SparkSession,
    path: str,
    year_range: tuple[int, int],
    table_format: str = "parquet",
) -> DataFrame:
    """Read an inclusive range of years from a ``write_by_year`` table, pruning all other partitions."""
    df = spark.read.format(table_format).load(path)
    return df.filter(F.col(YEAR_PARTITION).between(*year_range)).drop(YEAR_PARTITION)
