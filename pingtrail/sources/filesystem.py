"""Filesystem operations for jobs, built on the same Hadoop FileSystem client that Spark writes with."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists. By default, check this directory itself."""
        return self._files.exists(self._locate(name))

    def has_folder(self, name: str) -> bool:
        """Return whether ``name`` is a directory."""
        return self._files.isDirectory(self._locate(name))

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent forms of the path."""
        return self._files.makeQualified(self._locate("")).toString()

    def entries(self, name: str = "") -> list[DirectoryEntry]:
        """List a subdirectory, excluding the hidden entries Spark ignores. Return an empty list if it is missing."""
        if not self.has(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        entries = (
            DirectoryEntry(
                status.getPath().getName(), status.isDirectory(), status.getLen()
            )
            for status in statuses
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def holds_data(self, name: str) -> bool:
        """Return whether a subdirectory contains any non-hidden entries."""
        return bool(self._files.globStatus(self._locate(f"{name}/[^_.]*")))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def create(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._files.mkdirs(self._locate(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, overwriting it if it exists."""
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, such as a marker or a header-only file."""
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self.create(posixpath.dirname(target))
        if self.has(target) or not self._files.rename(
            self._locate(source), self._locate(target)
        ):
            raise OSError(f"Could not move {self / source} to {self / target}")

    def retire(self, name: str) -> None:
        """Archive a file or directory under ``_superseded`` so that a bad run can be rolled back."""
        self.move(name, f"_superseded/{name}/{generate_unique_name()}")

    def replace(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, archiving any existing version first."""
        if self.has(target):
            self.retire(target)
        self.move(source, target)

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[str]:
        """Create a staging subdirectory and yield its name. It is deleted only if the block succeeds."""
        name = f"{prefix}-{generate_unique_name()}"
        self.create(name)
        yield name
        self._files.delete(self._locate(name), True)

    @contextmanager
    def replacing_partitions(self, depth: int) -> Iterator[str]:
        """Yield a staging path for a table with ``depth`` partition levels, then ``replace`` each partition written."""
        with self.staging() as staging_dir:
            yield f"{staging_dir}/table"
            self._take_over(f"{staging_dir}/table", "", depth)

    def _take_over(self, source: str, target: str, depth: int) -> None:
        for entry in self.entries(source):
            staged_path, target_path = (
                posixpath.join(parent, entry.name) for parent in (source, target)
            )
            if depth > 1 and self.has(target_path):
                self._take_over(staged_path, target_path, depth - 1)
            else:
                self.replace(staged_path, target_path)

    def create_until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{generate_unique_name()}"
        self.create(name)
        self._files.deleteOnExit(self._locate(name))
        return self / name
