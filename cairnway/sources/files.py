"""Directory listings and small marker files on any file system accessible to the session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_DIGITS = 12


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.location}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.location}")

    def volume(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, prefix: str) -> str:
        """Return the suffix of the last name starting with ``prefix``, or ``""`` if none match."""
        matches = self._matches(f"{prefix}*")
        return (
            matches[-1].getPath().getName().removeprefix(prefix) if len(matches) else ""
        )

    def next_numbered(self, prefix: str) -> str:
        """Return ``prefix`` plus the next sequence number, zero-padded to sort numerically."""
        return f"{prefix}{int(self.last(prefix)[:_DIGITS] or 0) + 1:0{_DIGITS}d}"

    def _matches(self, pattern: str):
        glob = self._hadoop_path(f"{escape_glob(self.location)}/{pattern}")
        return self._files.globStatus(glob) or []

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it already exists."""
        self._files.create(self._child(name), False).close()

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Read the small text file ``name``, creating it from ``default_factory()`` if missing."""
        target = self._child(name)
        if not self._files.exists(target):
            temp_path = self._hadoop_path(
                target.getParent(), f".draft-{uuid.uuid4().hex}"
            )
            stream = self._files.create(temp_path, False)
            try:
                stream.write(default_factory().encode())
            finally:
                stream.close()
            self._files.rename(temp_path, target)
        return self.read_text(name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a subfolder with a unique name starting with ``prefix``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self._child(name)
        self._files.mkdirs(path)
        return ManagedFolder(name, f"{self.location}/{name}", self._files, path)


class ManagedFolder:
    """A folder created by this process. The library never deletes anything else."""

    def __init__(self, name: str, location: str, files, path):
        self.name = name
        self.location = location
        self._files = files
        self._path = path

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
