"""Utilities for directories and small metadata files on any file system Spark is configured for."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI, accessed through the session's Hadoop file systems and their credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.handle).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.handle)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self.file_system.isDirectory(self.handle)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.handle)
        )
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self.file_system.open(self.handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory, failing if it already exists."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self.file_system.create(temp_file.handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self.file_system.rename(
            temp_file.handle, target.handle
        ):
            raise FileExistsError(f"Another writer has already created {target.path}")

    @cached_property
    def handle(self) -> Any:
        """The underlying Hadoop ``Path``."""
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )

    @cached_property
    def file_system(self) -> Any:
        """The Hadoop ``FileSystem`` for this path."""
        return self.handle.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class TemporaryFolder:
    """A randomly named temporary directory, deleted by :meth:`remove` or when the application exits.

    These directories are the only data that this package ever deletes.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.file_system.mkdirs(self.location.handle)
        self.location.file_system.deleteOnExit(self.location.handle)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self.location.file_system.delete(self.location.handle, True)
        self.location.file_system.cancelDeleteOnExit(self.location.handle)


@dataclass(frozen=True)
class CommitLog:
    """An append-only log, stored as a directory of immutable JSON entries with versions starting at 1."""

    folder: Location

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Uses binary search, because a streaming job adds too many entries to list them all on every call.
        """

        def is_unused(version: int) -> bool:
            return not (self.folder / self._name(version)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the entry for the given version."""
        return json.loads((self.folder / self._name(version)).read_text())

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Append an entry, failing if another writer has already committed this version."""
        self.folder.create_file(self._name(version), json.dumps(entry, default=str))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
