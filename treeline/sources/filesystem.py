"""Directory operations on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Renames are I/O-bound, so many can run concurrently.
PARALLEL_RENAMES = 64


class Location:
    """A path on a Hadoop-compatible file system. Performs metadata operations only."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def make(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists() or not (statuses := self._system.listStatus(self._path)):
            return []
        # Fetch all paths as one string to avoid several Py4J calls per entry.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def move_entries(self, target: Location, renames: Mapping[str, str]) -> None:
        """Move entries into `target` in parallel. `renames` maps old names to new names."""
        with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
            list(
                pool.map(
                    lambda name: (self / name).move_to(target / renames[name]), renames
                )
            )

    @contextmanager
    def staging(self) -> Iterator[StagedFolder]:
        """Yield a new hidden staging subdirectory. Anything left in it is deleted on exit."""
        temp_dir = TemporaryFolder(self._spark, self.uri, "_staging")
        try:
            yield StagedFolder(self._spark, f"{temp_dir.uri}/output")
        finally:
            temp_dir.discard()


class StagedFolder(Location):
    """A directory written by this application, which can therefore safely clear it."""

    def move_to(self, target: Location) -> None:
        super().move_to(target)
        self._path, self.uri = target._path, target.uri

    def empty(self) -> None:
        """Delete the contents, keeping the directory as a marker of the write."""
        for name in self.names():
            self._system.delete((self / name)._path, True)


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
