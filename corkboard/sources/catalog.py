"""Tables registered in the Spark catalog."""

from __future__ import annotations

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from corkboard.sources.folders import Folder

# Plain file formats with no transaction support.
FILE_FORMATS = ("parquet", "orc", "json", "avro")

LOAD_COLUMN = "load_id"


def add_missing_columns(rows: DataFrame, name: str) -> None:
    """Add any new columns in ``rows`` to the schema of table ``name``, if the table exists."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        return
    existing_columns = spark.table(name).columns
    missing_fields = [
        StructField(field.name, field.dataType)
        for field in rows.schema
        if field.name not in existing_columns
    ]
    if missing_fields:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(missing_fields).toDDL()})",
            {"name": name},
        )


@dataclass(frozen=True)
class CatalogTable:
    """An append-only catalog table in any format, stored at ``path``, with idempotent loads keyed by label.

    Each load is a ``load_id`` partition. Plain file formats are written to a new directory that becomes visible
    once it is registered as a partition. This avoids a rename, but the catalog must persist as long as the files.
    Other formats, such as Delta, are assumed to commit appends atomically.
    """

    spark: SparkSession
    name: str
    path: str
    table_format: str = "parquet"

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows``, adding any new columns to the schema. No-op if ``label`` is already loaded."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label consists of letters, digits and dashes, unlike {label!r}"
            )
        labelled_df = rows.withColumn(LOAD_COLUMN, F.lit(label))
        if not self.spark.catalog.tableExists(self.name):
            labelled_df.limit(0).write.saveAsTable(
                self.name, self.table_format, "append", LOAD_COLUMN, path=self.path
            )
        elif self._has(label):
            return
        add_missing_columns(rows, self.name)
        if self.table_format in FILE_FORMATS:
            self._add_partition(rows, label)
        else:
            labelled_df.write.saveAsTable(
                self.name, self.table_format, "append", LOAD_COLUMN
            )
        self.spark.catalog.refreshTable(self.name)

    def _has(self, label: str) -> bool:
        return (
            not self.spark.table(self.name)
            .filter(F.col(LOAD_COLUMN) == label)
            .isEmpty()
        )

    def _add_partition(self, rows: DataFrame, label: str) -> None:
        partition_dir = Folder(self.spark, f"{self.path}/{label}-{uuid4().hex}")
        rows.write.format(self.table_format).save(partition_dir.path)
        partition_clause = f"PARTITION ({LOAD_COLUMN} = '{label}') LOCATION :location"
        sql_args = {"name": self.name, "location": partition_dir.uri}
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_clause}",
            sql_args,
        )
