"""Folder operations and atomic publishing on Hadoop file systems."""

import copy
import json
import time
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path that may not exist yet. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        suffix = f"/{name}".rstrip("/")
        child.path, child._hadoop_path = self.path + suffix, self._hadoop_path.suffix(
            suffix
        )
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        if not self.exists():
            return 0, 0
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in this folder."""
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file in this folder, failing if it already exists."""
        with closing(
            self._file_system.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write(json.dumps(content).encode())

    def publish_as(self, target: "Folder") -> None:
        """Rename this folder to ``target``, failing if another writer created the target first."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        renamed = not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target folder was created concurrently, the rename moves the source inside it.
        if not renamed or (target / self._hadoop_path.getName()).exists():
            raise FileExistsError(f"{target.path} was written by another job")

    @contextmanager
    def drafted(self) -> Iterator["Folder"]:
        """Yield a hidden sibling folder for staging, and rename it to this path on success.

        The commit is atomic for readers. Spark ignores staging folders left by interrupted jobs
        because their names start with an underscore.
        """
        staging = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        yield staging
        staging.publish_as(self)


@contextmanager
def temporary_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a hidden, uniquely named folder and delete it on exit."""
    folder = parent / f"_scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


class TempFolderTracker:
    """Tracks a streaming run's temporary folders and deletes them after a retention period."""

    def __init__(self, retention: timedelta) -> None:
        self._keep_for = retention.total_seconds()
        self._made: deque[tuple[Folder, float]] = deque()

    def add(self, folder: Folder) -> None:
        """Track a new folder and delete those superseded at least ``retention`` ago.

        The two most recent folders are always kept.
        """
        self._made.append((folder, time.monotonic()))
        while (
            len(self._made) > 2
            and time.monotonic() - self._made[1][1] >= self._keep_for
        ):
            expired, _ = self._made.popleft()
            expired._file_system.delete(expired._hadoop_path, True)
