"""Read text files as numbered lines, in evenly sized partitions for parsing."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.numbering import with_monotonic_id, number_runs
from playlens.operators.sizing import (
    BYTES_PER_BUSY_TASK,
    UNSPLITTABLE_FILE_PATTERN,
    max_partition_bytes,
)
from playlens.sources.scratch import materialize

_SPLIT_KEY = ("file_path", "file_block_start")

# Approximate ratio of uncompressed to compressed text size.
_COMPRESSION_RATIO = 6


def read_lines(
    spark: SparkSession,
    path: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read plain or gzipped UTF-8 text files as ``(line_no, line)`` rows.

    Lines are numbered from 1, ordered by file name and then by position in the file, regardless of how Spark
    assigns splits to tasks. Only LF ends a line, and invalid UTF-8 bytes become U+FFFD.
    ``materialize_fn`` is applied before numbering, and any columns it adds are preserved.

    When Spark cannot split a file evenly, as with a large gzip file, the reading task only decompresses it and its
    lines are repartitioned before ``materialize_fn`` runs. Lines from all other files are not shuffled.
    """
    text_df = spark.read.schema("line string").option("lineSep", "\n").text(path)
    target_bytes, num_partitions = _plan_partitions(spark, path)

    def with_source_position(df: DataFrame) -> DataFrame:
        return with_monotonic_id(
            df.select(
                F.make_valid_utf8("line").alias("line"),
                *map("_metadata.{}".format, _SPLIT_KEY),
            )
        )

    if num_partitions:
        is_oversized = _unsplit_read_bytes(spark) > 2 * target_bytes
        balanced_df = (
            with_source_position(text_df.filter(is_oversized))
            .repartition(num_partitions, "_step")
            .union(with_source_position(text_df.filter(~is_oversized)))
        )
    else:
        balanced_df = with_source_position(text_df)
    numbered_df = number_runs(materialize_fn(balanced_df), _SPLIT_KEY, "line_no")
    return numbered_df.select(
        "line_no", *numbered_df.drop("line_no", *_SPLIT_KEY).columns
    )


def _plan_partitions(spark: SparkSession, path: str) -> tuple[float, int]:
    """Return the target uncompressed bytes per task and the partition count for files with oversized splits."""
    # Safe to collect: one row per file is no more than Spark holds to plan the scan. File contents are not read.
    sizes = (
        spark.read.format("binaryFile")
        .load(path)
        .select(_estimate_uncompressed_bytes(), _unsplit_read_bytes(spark))
        .toArrow()
    )
    file_bytes, split_bytes = (column.to_numpy() for column in sizes.columns)
    target_bytes = min(
        max_partition_bytes(spark),
        max(
            file_bytes.sum() / spark.sparkContext.defaultParallelism,
            BYTES_PER_BUSY_TASK,
        ),
    )
    return float(target_bytes), math.ceil(
        file_bytes[split_bytes > 2 * target_bytes].sum() / target_bytes
    )


def _estimate_uncompressed_bytes() -> Column:
    return F.col("_metadata.file_size") * F.when(
        _is_unsplittable(), _COMPRESSION_RATIO
    ).otherwise(1)


def _unsplit_read_bytes(spark: SparkSession) -> Column:
    """Estimate a file's minimum split size. Spark splits plain files evenly, but never below the file open cost."""
    min_split_bytes = min(
        spark._jconf.filesOpenCostInBytes(), max_partition_bytes(spark)
    )
    return F.when(_is_unsplittable(), _estimate_uncompressed_bytes()).otherwise(
        F.least(_estimate_uncompressed_bytes(), F.lit(min_split_bytes))
    )


def _is_unsplittable() -> Column:
    return F.col("_metadata.file_name").rlike(UNSPLITTABLE_FILE_PATTERN)
