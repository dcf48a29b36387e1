"""Atomic multi-table commits.

A draft stages new table versions that are not yet visible to readers. Publishing it writes a single small manifest
with the current version of each table. Tables the draft does not modify keep their version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playlens.sources import files
from playlens.sources.versioned import VersionedTable


class Release:
    """A snapshot of the tables published under ``root``: release ``number``, or the latest at construction time.

    ``notes`` holds table metadata recorded by the jobs, such as how a model was trained.
    """

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark, self.root = spark, root
        manifest_file = files.find_last_match(
            spark, self.manifest_path(f"{number:08d}" if number else "*")
        )
        manifest = (
            json.loads(files.read_bytes(spark, manifest_file))
            if manifest_file
            else {"number": 0, "versions": {}}
        )
        self.number: int = manifest["number"]
        self.versions: dict[str, int] = manifest["versions"]
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def table(self, name: str) -> VersionedTable:
        """Return a table for reading, pinned to its version in this release."""
        return VersionedTable(
            self.spark, self.table_path(name), version=self.versions[name]
        )

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` if any of the given tables is missing from this release."""
        if missing := sorted(set(names) - self.versions.keys()):
            raise FileNotFoundError(
                f"{self.root} holds no complete release: it lacks {', '.join(missing)}"
            )

    def is_built_from(self, inputs: str, *names: str) -> bool:
        """Return whether all the given tables were published with the input fingerprint ``inputs``."""
        return all(
            name in self.versions and self.table(name).is_built_from(inputs)
            for name in names
        )

    def table_path(self, name: str) -> str:
        """Return the directory containing all versions of a table."""
        return files.join(self.root, "release", "tables", name)

    def manifest_path(self, number: str) -> str:
        """Return the manifest path for the given release number."""
        return files.join(self.root, "release", "_commits", f"{number}.json")


class DraftRelease:
    """An unpublished release. Reuses tables staged by an interrupted draft with the same ``inputs`` fingerprint."""

    def __init__(self, release: Release, inputs: str | None = None):
        self.release = release
        self.notes = dict(release.notes)
        self._origin = {"inputs": inputs or uuid.uuid4().hex, "after": release.number}
        self._versions = dict(release.versions)

    def replace(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite the table with the result of ``build`` and return the staged table."""
        return self._stage(name, lambda table: table.replace(build(), **self._origin))

    def append(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Append the result of ``build`` to the published version and return the full staged table."""
        return self._stage(
            name,
            lambda table: table.append(
                build(), onto=self.release.versions[name], **self._origin
            ),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, including any changes staged in this draft."""
        return self._table(name).read()

    def read_appended(self, name: str) -> DataFrame:
        """Read only the rows that ``append`` added to a table."""
        return self._table(name).read_last_write()

    def changes(self, *names: str) -> bool:
        """Return whether this draft has written any of the given tables."""
        return any(
            self._versions.get(name) != self.release.versions.get(name)
            for name in names
        )

    def publish(self) -> None:
        """Commit all staged tables atomically. Fails if another draft was published concurrently."""
        release_number = self.release.number + 1
        manifest = json.dumps(
            {"number": release_number, "versions": self._versions, "notes": self.notes}
        )
        files.create(
            self.release.spark,
            self.release.manifest_path(f"{release_number:08d}"),
            manifest.encode(),
        )

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.release.spark,
            self.release.table_path(name),
            version=self._versions[name],
        )

    def _stage(
        self, name: str, write: Callable[[VersionedTable], DataFrame]
    ) -> DataFrame:
        table = VersionedTable(self.release.spark, self.release.table_path(name))
        if table.notes() != self._origin:
            write(table)
        self._versions[name] = table.current_version()
        return self.read(name)
