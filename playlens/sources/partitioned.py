"""Large partitioned tables with partition pruning and per-partition overwrites.

Each write creates a standard partitioned Parquet directory, ``write=.../genre=Action/year=2012``. A small partition
index in the release tracks the current directory of each partition, so overwrites become visible atomically and
untouched partitions keep their files. Requires a case-sensitive file system.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playlens.sources import files
from playlens.sources.releases import DraftRelease, Release

# Partition values that are safe in directory names on any file system. Others are encoded as a tilde plus their hash.
_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z0-9]([A-Za-z0-9 -]{0,62}[A-Za-z0-9])?\z"


class PartitionedTable(NamedTuple):
    """A table partitioned on the ``by`` columns, which must be non-null strings or integers.

    The partition index also stores each partition's row count (``n_rows``) and the sum of each ``totals`` column.
    """

    name: str
    schema: str
    by: Sequence[str]
    totals: Sequence[str] = ()

    @property
    def listing(self) -> str:
        """The name of the partition index table in the release."""
        return f"{self.name}_slices"

    def read(self, release: Release) -> DataFrame:
        """Read the table. Filters on the ``by`` columns are pushed down to prune partitions."""
        if self.listing not in release.versions:
            raise FileNotFoundError(f"'{self.name}' is missing from {release.root}")
        schema = StructType.fromDDL(self.schema)
        # Safe to collect: one row per partition is less than Spark holds to plan the scan.
        partitions = (
            release.table(self.listing)
            .read()
            .select("folder", *self.by, self._stand_ins())
            .collect()
        )
        if not partitions:
            return release.spark.createDataFrame([], schema)
        base_path = release.table_path(self.name)
        reader = release.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*[files.join(base_path, row.folder) for row in partitions])
        return df.withColumns(
            {name: _as_given(name, partitions) for name in self._texts()}
        ).select(schema.names)

    def write(
        self, draft: DraftRelease, df: DataFrame, replaced: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the ``replaced`` partitions, with ``df``. Return the new partition index."""

        def build_partition_index() -> DataFrame:
            new_partitions_df = self._write_slices(draft.release, df)
            if replaced is None:
                return new_partitions_df
            return (
                draft.read(self.listing)
                .join(replaced, list(self.by), "left_anti")
                .unionByName(new_partitions_df)
            )

        return draft.replace(self.listing, build_partition_index)

    def _write_slices(self, release: Release, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new directory, then read it back to build its partition index entries."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        path = files.join(release.table_path(self.name), write_dir)
        unsafe_values = {
            name: F.when(~F.col(name).rlike(_SAFE_PARTITION_VALUE_PATTERN), F.col(name))
            for name in self._texts()
        }
        encoded_df = df.withColumns(
            {f"{name}_as_given": value for name, value in unsafe_values.items()}
        )
        encoded_df = encoded_df.withColumns(
            {
                name: F.coalesce(_hash_partition_value(f"{name}_as_given"), name)
                for name in unsafe_values
            }
        )
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        encoded_df.hint("rebalance", *self.by).write.partitionBy(*self.by).parquet(path)

        partition_dir = F.concat_ws(
            "/",
            F.lit(write_dir),
            *[F.concat_ws("=", F.lit(name), name) for name in self.by],
        )
        written_df = (
            release.spark.read.schema(encoded_df.schema)
            .parquet(path)
            .withColumn("folder", partition_dir)
        )
        written_df = written_df.withColumns(
            {name: F.coalesce(f"{name}_as_given", name) for name in unsafe_values}
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.totals]
        return written_df.groupBy(*self.by, "folder").agg(
            F.count("*").alias("n_rows"), *sum_exprs
        )

    def _texts(self) -> list[str]:
        schema = StructType.fromDDL(self.schema)
        return [
            name for name in self.by if isinstance(schema[name].dataType, StringType)
        ]

    def _stand_ins(self) -> Column:
        return F.struct(
            *[_hash_partition_value(name).alias(name) for name in self._texts()]
        ).alias("stand_ins")


def _hash_partition_value(column: str) -> Column:
    return F.concat(F.lit("~"), F.sha2(column, 256))


def _as_given(column: str, partitions: list[Row]) -> Column:
    """Restore hashed partition values. Only the partition column is referenced, so partition pruning still applies."""
    values_by_hash = {
        row.stand_ins[column]: row[column]
        for row in partitions
        if row.stand_ins[column] in row.folder
    }
    original_value = F.try_element_at(
        F.from_json(F.lit(json.dumps(values_by_hash)), "map<string, string>"),
        F.col(column),
    )
    return (
        F.when(F.col(column).startswith("~"), original_value).otherwise(F.col(column))
        if values_by_hash
        else F.col(column)
    )
