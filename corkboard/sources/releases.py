"""Atomic publishing of multi-table releases on any storage system."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from corkboard.session import run_concurrently
from corkboard.sources.folders import Folder


class Release(NamedTuple):
    number: int
    label: str
    path: str


class ReleaseStore:
    """A directory of numbered releases. Supports one writer at a time.

    Each attempt writes its tables to a unique subdirectory, then commits the release by creating an empty
    marker that references it. Nothing is renamed, so this is as safe on object storage as on HDFS, and
    nothing is deleted, so earlier releases remain readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def published(self) -> list[Release]:
        """Return all published releases, oldest first."""
        markers = (name.split("-", 2) for name in (self.folder / "_published").names())
        return [
            Release(
                int(number), unquote(label), f"{self.folder.path}/{number}-{attempt_id}"
            )
            for number, attempt_id, label in markers
        ]

    def publish(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        """Write ``tables`` by name as the next release. No-op if a release with ``label`` already exists."""
        existing_releases = self.published()
        if label and any(release.label == label for release in existing_releases):
            return
        attempt_name = f"{len(existing_releases) + 1:08d}-{uuid4().hex}"
        attempt_dir = self.folder / attempt_name
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(f"{attempt_dir.path}/{name}"),
            tables,
        )
        (
            self.folder / f"_published/{attempt_name}-{quote(label or '', safe='')}"
        ).create()

    def read(self, number: int | None = None) -> dict[str, DataFrame]:
        """Return the tables of a release, keyed by name. Defaults to the latest release."""
        matching_releases = [
            release for release in self.published() if number in (None, release.number)
        ]
        if not matching_releases:
            raise FileNotFoundError(f"{self.folder.path} has no such release")
        path = matching_releases[-1].path
        table_names = Folder(self.spark, path).names()
        tables = run_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(f"{path}/{name}"),
            table_names,
        )
        return dict(zip(table_names, tables, strict=True))
