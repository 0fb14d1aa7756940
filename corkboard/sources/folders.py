"""Directory operations on any file system that Spark supports. Handles metadata only, never row data."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._hadoop("fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, which resolves identically in every process."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def create(self) -> Folder:
        """Create the directory and its parents if they don't exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")
        return self

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the JVM exits."""
        temp_dir = (self / f"{prefix}-{uuid4().hex}").create()
        self._files.deleteOnExit(temp_dir._location)
        return temp_dir

    def remove(self) -> None:
        """Delete the path recursively. Only use this on paths created by the current run."""
        self._files.delete(self._location, True)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry, as a table can have many commits.
        entries = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(entries).mkString(
            "\0"
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def rename_to(self, target: Folder) -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
