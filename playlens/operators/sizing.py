"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Bytes a Spark row uses for a fixed-width value, or for the pointer to a variable-length one.
_SLOT_BYTES = 8

# Minimum stored bytes that justify starting a CPU-heavy task such as parsing or tokenizing.
BYTES_PER_BUSY_TASK = 96 * 1024

# Matches compressed files that are not splittable and must be read by a single task.
UNSPLITTABLE_FILE_PATTERN = r"\.(gz|gzip|zst|zstd|lz4|snappy|deflate)$"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, but a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def decoded_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size, which for repetitive data can be 100 times its size on disk."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )


def broadcast_limit(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the decoded rows fit the broadcast limit. Scans only if the optimizer's estimate fits."""
    return estimated_bytes(df) <= broadcast_limit(df) and decoded_bytes(
        df.coalesce(1)
    ) <= broadcast_limit(df)


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's default number of shuffle partitions."""
    return df.sparkSession._jconf.defaultNumShufflePartitions()


def max_partition_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``."""
    return spark._jconf.filesMaxPartitionBytes()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input with few splits to increase parallelism before CPU-heavy work.

    Spark sizes tasks by bytes, so a few megabytes of text would be parsed on one core, as would an unsplittable
    file of any size. An input with enough splits to use more than half of the cores is returned unchanged.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    n_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_BUSY_TASK
    )
    n_splits = max(1, size_bytes // max_partition_bytes(spark))
    if (
        n_splits > 1
        and len(paths := df._jdf.inputFiles()) < n_tasks
        and any(re.search(UNSPLITTABLE_FILE_PATTERN, p) for p in paths)
    ):
        n_splits = len(paths)
    return df.repartition(n_tasks, *keys) if 2 * n_splits <= n_tasks else df


def repartition_by_row_count(
    df: DataFrame, n_rows: int, rows_per_task: int, *keys: str
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` to bound task size before a step that multiplies rows.

    Spark would size these tasks by compressed bytes and cap their number at ``spark.sql.shuffle.partitions``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_rows / rows_per_task)), *keys)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType():
            content_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case ArrayType(elementType=element_type):
            content_bytes = F.aggregate(
                value,
                slot_bytes,
                lambda total, item: total + _estimate_value_bytes(item, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            content_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(key_type)
            ) + _estimate_value_bytes(F.map_values(value), ArrayType(value_type))
        case _:
            return slot_bytes
    return slot_bytes + F.coalesce(content_bytes, F.lit(0))
