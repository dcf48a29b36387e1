"""A directory-based table catalog that every job uses for input and output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from playlens import schemas
from playlens.operators.sizing import spread
from playlens.sources import files, scratch
from playlens.sources.csv_files import read_csv, read_header, write_csv
from playlens.sources.releases import DraftRelease, Release
from playlens.sources.text_lines import read_lines
from playlens.sources.versioned import VersionedTable

_TABLE_SUFFIXES = (".parquet", ".csv")
_TEXT_SUFFIXES = (".txt", ".json", ".json.gz")
_DUMP_SUFFIXES = (".parquet", *_TEXT_SUFFIXES)


class Tables:
    """A catalog of the tables under ``root``. One job's output directory can be the next job's input.

    A table ``name`` resolves to a table in the release, a versioned table ``name/``, or a file or directory
    ``name.parquet`` or ``name.csv``. A dump is a table of numbered lines, or raw text in ``name.txt``, ``name.json`` or
    ``name.json.gz``. Each instance is pinned to one release, the latest by default, until it publishes a new one.
    """

    def __init__(
        self, spark: SparkSession, root: str, release_number: int | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.release = Release(spark, self.root, release_number)

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> Tables:
        """Return a catalog for ``root``, defaulting to a new directory on shared storage."""
        return cls(spark, root or scratch.new_folder_path(spark, "output"))

    def path(self, *names: str) -> str:
        """Join path segments onto the root directory."""
        return files.join(self.root, *names)

    def versioned(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return a handle to the versioned table ``name``, which need not exist yet."""
        self._check_is_not_released(name)
        return VersionedTable(self.spark, self.path(name), file_format)

    @contextmanager
    def publishing(self, inputs: str | None = None) -> Iterator[DraftRelease]:
        """Yield a draft release and publish it atomically if the block exits without an exception."""
        draft = DraftRelease(self.release, inputs)
        yield draft
        draft.publish()
        self.release = Release(self.spark, self.root)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._find(name) is not None

    def locate(self, name: str) -> str:
        """Return the table's path, raising ``FileNotFoundError`` if it does not exist."""
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(
                f"'{name}' is missing from {self.root}: expected {' or '.join(_get_candidate_file_names(name))}"
            )
        return path

    def read(self, name: str) -> DataFrame:
        """Read a table, applying its declared schema if it has one."""
        if table := self._committed(name):
            return table.read()
        path = self.locate(name)
        schema = schemas.TABLE_SCHEMAS.get(name)
        if path.endswith(".parquet"):
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(path)
        if path.endswith(".csv"):
            column_types = _parse_column_types(schemas.CSV_TABLE_SCHEMAS.get(name))
            fields = [
                StructField(column, column_types.get(column, StringType()))
                for column in read_header(self.spark, path)
            ]
            return read_csv(self.spark, path, StructType(fields))
        return read_lines(self.spark, path)

    def read_dump(
        self, name: str, materialize_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Parse and store a dump on all cores with ``materialize_fn``. Text lines are numbered without an extra copy."""
        path = self.locate(name)
        return (
            read_lines(self.spark, path, materialize_fn)
            if path.endswith(_TEXT_SUFFIXES)
            else materialize_fn(spread(self.read(name)))
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table ``name`` and read it back."""
        self._check_is_not_released(name)
        path = self.path(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the CSV table ``name`` and read it back."""
        self._check_is_not_released(name)
        path = self.path(f"{name}.csv")
        write_csv(df, path, mode="overwrite")
        return read_csv(self.spark, path, df.schema)

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever any file in the given tables changes."""
        table_paths = [
            table.folders() if (table := self._committed(name)) else [self.locate(name)]
            for name in names
        ]
        return files.fingerprint(
            self.spark, [path for paths in table_paths for path in paths]
        )

    def check(self, name: str, *columns: str) -> None:
        """Validate that the stored table has ``columns`` (by default, all declared columns) with the declared types."""
        path = self.locate(name)
        expected_types = _parse_column_types(schemas.TABLE_SCHEMAS[name])
        actual_types = dict(
            (
                self.spark.read.parquet(path)
                if path.endswith(".parquet")
                else self.read(name)
            ).dtypes
        )
        mismatches = [
            f"{column} should be {expected_types[column].simpleString()} but is {actual_types.get(column, 'missing')}"
            for column in columns or expected_types
            if actual_types.get(column) != expected_types[column].simpleString()
        ]
        if mismatches:
            raise ValueError(f"Table '{name}' in {self.root}: {'; '.join(mismatches)}")

    def _check_is_not_released(self, name: str) -> None:
        if name in self.release.versions:
            raise ValueError(
                f"'{name}' is part of the release in {self.root}, and cannot be written on its own"
            )

    def _committed(self, name: str) -> VersionedTable | None:
        if name in self.release.versions:
            return self.release.table(name)
        return table if (table := self.versioned(name)).exists() else None

    def _find(self, name: str) -> str | None:
        if table := self._committed(name):
            return table.root
        return next(
            (
                path
                for path in map(self.path, _get_candidate_file_names(name))
                if files.exists(self.spark, path)
            ),
            None,
        )


def _get_candidate_file_names(name: str) -> list[str]:
    is_dump = schemas.TABLE_SCHEMAS.get(name) == schemas.DUMP_LINES_SCHEMA
    return [
        name + suffix for suffix in (_DUMP_SUFFIXES if is_dump else _TABLE_SUFFIXES)
    ]


def _parse_column_types(schema: str | None) -> dict[str, DataType]:
    return (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
