"""Versioned tables with atomic commits.

Each write goes to a new directory of plain Parquet or CSV files, called a part. It becomes visible only once a
commit file lists the parts that make up the new version. An interrupted job therefore leaves the previous version
readable, and a job can read the table it is overwriting. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlens.operators.ranking import keep_first, keep_last
from playlens.sources import files
from playlens.sources.csv_files import read_csv, write_csv

# Compaction threshold: this many parts at one level are merged into a single part at the next level. This keeps
# the part count low under frequent appends while rewriting each row only a few times.
PARTS_PER_MERGE = 32

# Number of recent versions retained during cleanup, so that in-flight reads can finish.
RETAINED_VERSIONS = 10


class UpsertRule(NamedTuple):
    """Deduplication rule: keep the first row per ``key`` by ``order``, or the last if ``latest`` is set."""

    key: Sequence[str]
    order: Sequence[str]
    latest: bool

    def apply(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to one row per key."""
        return (keep_last if self.latest else keep_first)(df, self.key, self.order)


class _Commit(NamedTuple):
    """Metadata for one table version. ``parts`` maps each part, oldest first, to its compaction level."""

    version: int
    parts: dict[str, int]
    file_format: str
    schema: dict
    upsert_rule: Sequence | None
    notes: dict[str, Any]


class VersionedTable:
    """A versioned table under ``root``. Each write commits ``notes`` metadata with its rows to track progress.

    Passing ``version`` gives a read-only snapshot of the table as of that version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        version: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.version = version
        self._own_parts: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the notes of the latest commit, or an empty dict if there are no commits."""
        commit = self._latest()
        return commit.notes if commit else {}

    def current_version(self) -> int:
        """Return the current version number. Versions start at 1."""
        return self._current().version

    def is_built_from(self, inputs: str) -> bool:
        """Return whether the latest commit matches this table's file format and the ``inputs`` fingerprint."""
        commit = self._latest()
        return commit is not None and (
            commit.file_format,
            commit.notes.get("inputs"),
        ) == (self.file_format, inputs)

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for tools that read the files directly."""
        return [files.join(self.root, part) for part in self._current().parts]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._current()
        return self._merged(commit, list(commit.parts))

    def read_last_write(self) -> DataFrame:
        """Read only the rows passed to the latest write."""
        commit = self._current()
        return self._scan(commit, list(commit.parts)[-1:])

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._commit(df, notes, base=None)

    def append(
        self,
        df: DataFrame,
        onto: int | None = None,
        merge_parts: bool = True,
        **notes: Any,
    ) -> DataFrame:
        """Append ``df`` to the current version, or to version ``onto``, and return the new rows from storage.

        ``merge_parts=False`` disables compaction, which guarantees that existing rows stay in their files.
        """
        base = self._load(self._commit_path(f"{onto:08d}")) if onto else self._latest()
        return self._commit(df, notes, base, merge_parts=merge_parts)

    def upsert(self, df: DataFrame, rule: UpsertRule, **notes: Any) -> None:
        """Upsert ``df``, whose keys must be unique. Only ``df`` is written; ``rule`` is applied on read."""
        self._commit(df, notes, self._latest(), rule)

    def discard_superseded(self, keep_versions: int = RETAINED_VERSIONS) -> None:
        """Delete parts written by this instance that the last ``keep_versions`` versions do not reference.

        This bounds storage for jobs that write repeatedly. Parts written by earlier runs are never deleted.
        """
        latest_version = self.current_version()
        retained = range(max(latest_version - keep_versions, 0) + 1, latest_version + 1)
        live_parts = {
            part
            for version in retained
            for part in self._load(self._commit_path(f"{version:08d}")).parts
        }
        for part in self._own_parts - live_parts:
            files.remove_owned_folder(self.spark, files.join(self.root, part))
        self._own_parts &= live_parts

    def _commit(
        self,
        df: DataFrame,
        notes: dict[str, Any],
        base: _Commit | None,
        rule: UpsertRule | None = None,
        merge_parts: bool = True,
    ) -> DataFrame:
        if self.version:
            raise ValueError(f"Version {self.version} of {self.root} can only be read")
        latest, base_parts = self._latest(), {}
        if base:
            expected = base.file_format, StructType.fromJson(base.schema).simpleString()
            if expected != (self.file_format, df.schema.simpleString()):
                raise ValueError(
                    f"Rows added to {self.root} must have its file format, columns and types: {expected}"
                )
            base_parts = (
                self._with_small_parts_merged(base) if merge_parts else base.parts
            )
        part = self._write_part(df)
        version = latest.version + 1 if latest else 1
        commit = _Commit(
            version,
            base_parts | {part: 0},
            self.file_format,
            df.schema.jsonValue(),
            rule,
            notes,
        )
        files.create(
            self.spark,
            self._commit_path(f"{version:08d}"),
            json.dumps(commit._asdict()).encode(),
        )
        return self._scan(commit, [part])

    def _with_small_parts_merged(self, commit: _Commit) -> dict[str, int]:
        parts, level = commit.parts, 0
        while (
            len(level_parts := [part for part in parts if parts[part] == level])
            >= PARTS_PER_MERGE
        ):
            level += 1
            compacted_part = self._write_part(self._merged(commit, level_parts))
            parts = {part: parts[part] for part in parts if part not in level_parts} | {
                compacted_part: level
            }
        return parts

    def _write_part(self, df: DataFrame) -> str:
        part = f"rows-{uuid.uuid4().hex}"
        if self.file_format == "csv":
            write_csv(df, files.join(self.root, part))
        else:
            df.write.parquet(files.join(self.root, part))
        self._own_parts.add(part)
        return part

    def _merged(self, commit: _Commit, parts: list[str]) -> DataFrame:
        df = self._scan(commit, parts)
        return (
            UpsertRule(*commit.upsert_rule).apply(df)
            if commit.upsert_rule and len(parts) > 1
            else df
        )

    def _scan(self, commit: _Commit, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = [files.join(self.root, part) for part in parts]
        if commit.file_format == "csv":
            return read_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self) -> _Commit:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"Nothing has been written to {self.root} yet")
        return commit

    def _latest(self) -> _Commit | None:
        path = files.find_last_match(
            self.spark,
            self._commit_path(f"{self.version:08d}" if self.version else "*"),
        )
        return self._load(path) if path else None

    def _load(self, path: str) -> _Commit:
        return _Commit(**json.loads(files.read_bytes(self.spark, path)))

    def _commit_path(self, version: str) -> str:
        return files.join(self.root, "_commits", f"{version}.json")
