"""Directory listing and small metadata file I/O on any file system accessible to the cluster.

Existing data is never deleted or overwritten. New data is written to a new folder and becomes visible only once a
commit log entry references it.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("A location must not be empty")
        self.spark = spark
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str) -> Any:
        return self._path_class(self / name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """List this folder or a subfolder in sorted order, excluding entries that Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(
                f"Cannot create {self / new_name}; has another writer done so?"
            )

    def join(self, parts: Sequence[str], name: str) -> None:
        """Concatenate part files from one folder into a single file.

        File systems with native concat support, such as HDFS, copy no data. Others fall back to a buffered copy.
        """
        if len(parts) == 1:
            self.move(parts[0], name)
        elif self._system.hasPathCapability(
            self._path(""), "fs.capability.paths.concat"
        ):
            temp_name = f"{parts[0]}.joined"
            paths = self.spark.sparkContext._gateway.new_array(
                self._path_class, len(parts)
            )
            paths[:] = list(map(self._path, parts))
            self._system.create(self._path(temp_name), False).close()
            self._system.concat(self._path(temp_name), paths)
            self.move(temp_name, name)
        else:
            with self._creating(name) as target:
                for part in parts:
                    with closing(self._system.open(self._path(part))) as source:
                        source.transferTo(target)

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with self._creating(name) as stream:
            stream.write(content)

    @contextmanager
    def _creating(self, name: str) -> Iterator[Any]:
        """Yield an output stream for creating a file atomically. Fails if the file already exists."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_name), False)) as stream:
            yield stream
        self.move(temp_name, name)


class CommitLog:
    """A log of JSON entries, versioned from 1. Appending an entry atomically publishes new data."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def __len__(self) -> int:
        """Return the number of entries, using binary search to avoid listing a long log."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda version: not self._has(version),
            )
            - 1
        )

    def _has(self, version: int) -> bool:
        return self._folder.exists(_entry_name(version))

    def entry(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_entry_name(version)))

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest ``(version, entry)``, or ``(0, {})`` if the log is empty."""
        version = len(self)
        return version, self.entry(version) if version else {}

    def add(self, entry: dict[str, Any], after: int | None = None) -> int:
        """Append an entry and return its version. With ``after``, write version ``after + 1`` or fail if it exists."""
        version = (len(self) if after is None else after) + 1
        self._folder.write_text(_entry_name(version), json.dumps(entry, indent=1))
        return version


def _entry_name(version: int) -> str:
    return f"{version:08d}.json"
