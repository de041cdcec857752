"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet.

    An instance only deletes paths it owns, meaning those created through it, never existing data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob, sorted and relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, pattern: str) -> str | None:
        """Return the last glob match by name, or None, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI of a child path, including its scheme."""
        return self._fs.makeQualified(self._child(name)).toString()

    def contains(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory, recursively."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def make_folder(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._fs.mkdirs(self._child(name))
        return self / name

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and mark it as owned, so that :meth:`discard` can delete it."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def made(self, name: str) -> bool:
        """Return whether this instance owns the path or one of its parent directories."""
        return any(
            str(path) in self._made for path in (name, *PurePosixPath(name).parents)
        )

    def discard(self, name: str) -> bool:
        """Delete a path if this instance owns it (see :meth:`made`); return whether it was owned."""
        if not self.made(name):
            return False
        self._fs.delete(self._child(name), True)
        self._made.discard(name)
        return True

    def move(self, name: str, target_name: str) -> None:
        """Rename a path within this directory, failing if the destination already exists."""
        if self.made(str(PurePosixPath(target_name).parent)) and not self.made(name):
            raise PermissionError(
                f"{self / name} would be removed together with its new folder"
            )
        destination = self._child(target_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination):
            raise FileExistsError(self / target_name)
        if not self._fs.rename(self._child(name), destination):
            raise OSError(f"could not move {self / name} to {self / target_name}")
        if self.made(name):
            self._made.discard(name)
            self._made.add(target_name)

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file via a temporary file. The target must not exist yet."""
        temp_name = self.new_name("_draft-")
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory, and delete only that subdirectory on exit."""
        name = self.new_name(f"{prefix}-")
        child = Folder(self._spark, self.make_folder(name))
        try:
            yield child
        finally:
            self.discard(name)

    def _child(self, name: str):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str):
        """Return the file statuses that match a glob. Hadoop sorts them by path."""
        return self._fs.globStatus(self._child(pattern)) or []
