"""Small-file I/O through the Hadoop FileSystem API, so it works on any storage that Spark can access."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Uniquely named folders created by this run. Only these may be deleted.
_created_paths: set[str] = set()


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._store.mkdirs(self._child(""))

    def new_name(self, prefix: str, suffix: str = "") -> str:
        """Generate a unique subfolder name and register it as owned by this run, so it can be deleted later."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}{suffix}"
        _created_paths.add(f"{self.path}/{name}")
        return name

    def is_own(self, name: str) -> bool:
        """Return whether ``name`` is a folder registered by :meth:`new_name`, or a path inside one."""
        top_level, *subpath_parts = name.split("/")
        return (
            f"{self.path}/{top_level}" in _created_paths and ".." not in subpath_parts
        )

    def remove_own(self, name: str) -> None:
        if not self.is_own(name):
            raise PermissionError(f"{self.path}/{name} was not made by this run.")
        if not self._store.delete(self._child(name), True) and self._store.exists(
            self._child(name)
        ):
            raise OSError(f"{self.path}/{name} could not be removed.")
        _created_paths.discard(f"{self.path}/{name}")

    def size(self, name: str) -> int:
        """Return the total size of a folder in bytes, including subfolders."""
        return self._store.getContentSummary(self._child(name)).getLength()

    def last_written(self, name: str) -> datetime:
        """Return the modification time of a file or a folder's newest file (the Unix epoch for an empty folder)."""
        files = self._store.listFiles(self._child(name), True)
        latest_mtime_ms = 0
        while files.hasNext():
            latest_mtime_ms = max(latest_mtime_ms, files.next().getModificationTime())
        return datetime.fromtimestamp(latest_mtime_ms / 1000, timezone.utc)

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of all paths that match a glob pattern, in path order."""
        return [
            status.getPath().getName()
            for status in self._store.globStatus(self._child(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        statuses = self._store.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")
