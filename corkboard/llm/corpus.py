"""Reader for a corpus stored as a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads the tables at ``<folder>/<name>.parquet``, each of which may be a file or a directory."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: ``doc_id`` and ``quality`` (1 or 0) for each manually labelled document."""
        return self._read("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")
