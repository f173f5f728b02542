"""Versioned directories whose contents are replaced atomically.

Overwriting a directory in place deletes the old data first, so a concurrent reader finds nothing
and a crash loses the data. Instead, each write creates a new version alongside the old ones and
is committed by writing an empty marker file::

    <folder>/000001-5f2c09d1/...
    <folder>/000002-b7e4a630/...
    <folder>/_complete/000001-5f2c09d1
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tabforest.sources import storage

# The commit marker and data path of each retained version written by this run, keyed by directory.
_written: dict[str, list[tuple[storage.OwnedPath, storage.OwnedPath]]] = {}


class Version(NamedTuple):
    """An increasing version number and a token that distinguishes this write from aborted ones."""

    number: int
    token: str

    def __str__(self) -> str:
        return f"{self.number:06d}-{self.token}"

    @classmethod
    def parse(cls, name: str) -> Version:
        """Parse a version from its ``str`` representation."""
        number, _, token = name.partition("-")
        return cls(int(number), token)


class VersionedFolder:
    """A versioned directory that supports one writer at a time and any number of readers.

    If ``keep`` is set, a run retains only the latest ``keep`` of the versions it wrote.
    Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._keep = keep

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = storage.matching(self.spark, f"{self.path}/_complete/*")
        return sorted(Version.parse(marker.rpartition("/")[2]) for marker in markers)

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.versions(), default=None)

    def path_of(self, version: Version) -> str:
        """Return the data directory of ``version``."""
        return f"{self.path}/{version}"

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        if number is None:
            current = self.current()
            number = current.number + 1 if current else 1
        version = Version(number, uuid.uuid4().hex[:8])
        version_dir = storage.OwnedPath(self.spark, self.path_of(version))
        marker = storage.OwnedPath(self.spark, f"{self.path}/_complete/{version}")
        yield version
        storage.write_text(self.spark, marker.path, "")
        if self._keep is not None:
            retained = _written.setdefault(self.path, [])
            retained.append((marker, version_dir))
            if len(retained) > self._keep:
                for expired_path in retained.pop(0):
                    expired_path.remove()
