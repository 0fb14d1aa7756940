"""Tables with atomic, idempotent writes, so that a failed job can be retried without losing or duplicating rows.

A table is a directory of Parquet subdirectories named ``commit=<number>``. Each commit is written to a hidden
staging directory and published with a single rename, so readers never see a partial write. A commit's label is
an idempotency key for a unit of work, such as a micro-batch; writing the same label again is a no-op. The table
directory is never listed, so commits stay cheap as the history grows.

A table supports one writer at a time and requires atomic directory renames; ``ReleaseStore`` and
``CatalogTable`` work without them. Nothing is ever deleted: ``superseded`` lists the commits that a retention
policy can remove.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corkboard.operators.ranking import max_row_per_key
from corkboard.sources.folders import Folder

# URI schemes of object stores, where directory renames happen file by file and aren't atomic.
_OBJECT_STORES = ("s3:", "s3a:", "s3n:", "gs:", "wasb:", "wasbs:")

_log = logging.getLogger(__name__)


class Commit(NamedTuple):
    number: int
    path: str


class Table:
    """Base class for a table stored as a sequence of commits. Subclasses define which commits are current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _commit(self, number: int) -> Commit:
        return Commit(number, f"{self.folder.path}/commit={number:010d}")

    def _is_free(self, number: int) -> bool:
        """Return whether ``number`` is unused. Commits removed by retention are detected by the next number's claim."""
        return (
            not (self.folder / f"commit={number:010d}").exists()
            and not self._claims(number + 1).exists()
        )

    def _claims(self, number: int) -> Folder:
        return self.folder / f"_claims/{number}"

    def last_number(self) -> int:
        """Find the latest commit number by exponential search. Returns 0 if there are no commits."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def label_of(self, commit: Commit) -> str:
        return Folder(self.spark, f"{commit.path}/_label").names()[0]

    def has(self, label: str) -> bool:
        """Return whether ``label`` has been committed."""
        attempted_commits = (
            self._commit(int(number))
            for number in (self.folder / f"_labels/{label}").names()
        )
        return any(
            Folder(self.spark, f"{commit.path}/_label/{label}").exists()
            for commit in attempted_commits
        )

    def commit(self, write_fn: Callable[[str], None], label: str | None = None) -> None:
        """Call ``write_fn`` with a staging path, then publish it. No-op if ``label`` is already committed."""
        if self.folder.uri.startswith(_OBJECT_STORES):
            raise ValueError(
                f"{self.folder.path} is on a store that can't rename a folder atomically"
            )
        label = label or uuid4().hex
        if self.has(label):
            _log.info("%s already has %s", self.folder.path, label)
            return
        staging_dir = self.folder / f"_staging/{uuid4().hex}"
        new_commit = self._commit(self.last_number() + 1)
        write_fn(staging_dir.path)
        (staging_dir / f"_label/{label}").create()
        (self.folder / f"_labels/{label}/{new_commit.number}").create()
        self._claims(new_commit.number).create()
        staging_dir.rename_to(Folder(self.spark, new_commit.path))
        _log.info("published commit %d of %s", new_commit.number, self.folder.path)

    def commits(self, after: int = 0) -> list[Commit]:
        """Return the published commits with a number greater than ``after``, oldest first."""
        return [
            self._commit(number) for number in range(after + 1, self.last_number() + 1)
        ]

    def current(self) -> list[Commit]:
        """Return the commits that make up the current table state."""
        return self.commits()

    def superseded(self) -> list[str]:
        """Return the paths of commits that are no longer part of the current table state."""
        return [
            commit.path for commit in sorted(set(self.commits()) - set(self.current()))
        ]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current table state, merging the commits' schemas unless ``schema`` is given."""
        return self.read_commits(self.current(), schema)

    def read_commits(
        self, commits: Sequence[Commit], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the rows written by ``commits``. With a ``schema``, an empty list returns an empty DataFrame."""
        paths = [commit.path for commit in commits]
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.spark.read.option("mergeSchema", True).parquet(*paths)


class AppendTable(Table):
    """An append-only table. Later appends may add columns, which are null for earlier rows."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. No-op if ``label`` is already committed."""
        self.commit(df.write.parquet, label)


class SnapshotTable(Table):
    """A table where each commit is a full snapshot. A new snapshot may be derived from the current one."""

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table contents with ``df``. No-op if ``label`` is already committed."""
        self.commit(df.write.parquet, label)

    def current(self) -> list[Commit]:
        return [self._commit(number)] if (number := self.last_number()) else []


class CompactingTable(Table):
    """A table of incremental changes that ``fold`` merges using tiered compaction.

    Every 16th commit compacts the previous 15, every 256th also compacts the previous 15 compacted commits,
    and so on. Read and write amplification therefore grow logarithmically with the number of commits: after
    a million, a read opens at most 75 directories and a row has been rewritten at most 4 times.
    """

    FOLDED_COMMITS = 16

    def __init__(
        self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self.fold = fold

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Commit the changes in ``df``, compacting when due. No-op if ``label`` is already committed."""
        last_number = self.last_number()
        if commits_to_compact := sorted(
            set(self._covering(last_number)) - set(self._covering(last_number + 1))
        ):
            df = df.unionByName(self.read_commits(commits_to_compact, df.schema))
        self.commit(self.fold(df).write.parquet, label)

    def current(self) -> list[Commit]:
        return self._covering(self.last_number())

    def _covering(self, number: int) -> list[Commit]:
        """Return the minimal set of commits that contains all changes up to commit ``number``."""
        commits, span = [], 1
        while number:
            while number % (span * self.FOLDED_COMMITS) == 0:
                span *= self.FOLDED_COMMITS
            commits.insert(0, self._commit(number))
            number -= span
        return commits


class UpsertTable(CompactingTable):
    """A table that keeps the row with the highest ``version`` for each key."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], version: str
    ):
        super().__init__(spark, path, lambda df: max_row_per_key(df, keys, [version]))

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df`` by version; it may contain duplicate keys. No-op if ``label`` is already committed."""
        self.add(df, label)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self.fold(super().read(schema))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the snapshot table at ``path`` with ``df`` and read it back."""
    table = SnapshotTable(df.sparkSession, path)
    table.replace(df)
    return table.read(df.schema)
