"""Global row numbers and running totals, without sorting a whole table or group in a single task.

Rows are range-partitioned, each partition is aggregated independently, and the totals of the preceding partitions are
added as offsets. The partitions are materialized first, because Spark resamples range boundaries on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.scratch import materialize


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers in ``order``, starting at 1."""
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    return number_runs(
        materialize(with_monotonic_id(sorted_df)), ["_range"], output_col
    ).drop("_range")


def with_monotonic_id(df: DataFrame) -> DataFrame:
    """Add ``_step``, an id that increases by one per row within a partition."""
    return df.withColumn("_step", F.monotonically_increasing_id())


def number_runs(df: DataFrame, run_cols: Sequence[str], output_col: str) -> DataFrame:
    """Number materialized rows without shuffling them. They must have been in order when ``with_monotonic_id`` ran.

    A run is a contiguous slice of one partition, such as a file split; ``run_cols`` identify and order the runs.
    One row per run is collected and broadcast, which is no more than Spark itself tracks per task.
    """
    runs = (
        df.groupBy(*run_cols)
        .agg(F.count("*").alias("rows"), F.min("_step").alias("first_step"))
        .toArrow()
    )
    runs = runs.sort_by([(name, "ascending") for name in run_cols])
    row_counts = runs["rows"].to_numpy()
    offsets = np.cumsum(row_counts) - row_counts + 1 - runs["first_step"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        runs.select(list(run_cols)).append_column("_shift", pa.array(offsets))
    )
    row_num = F.col("_step") + F.col("_shift")
    return df.join(F.broadcast(offsets_df), list(run_cols)).select(
        *df.drop("_step").columns, row_num.alias(output_col)
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *value_cols: str
) -> DataFrame:
    """For each value column, add its inclusive cumulative sum ``running_<name>`` and its total ``total_<name>``.

    Both are computed per group. Keys must not be null; with no keys, the whole table is one group.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    partitioned = materialize(
        partitioned.withColumns({"_table": F.lit(0), "_range": F.spark_partition_id()})
    )
    group_cols = ["_table", *keys]
    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = partitioned.groupBy(*group_cols, "_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    output_cols = []
    for name in value_cols:
        offset = F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0))
        offsets = offsets.withColumns(
            {f"_before_{name}": offset, f"total_{name}": F.sum(name).over(group_window)}
        )
        output_cols += [
            (F.col(f"_before_{name}") + F.sum(name).over(window)).alias(
                f"running_{name}"
            ),
            f"total_{name}",
        ]
    return partitioned.join(offsets.drop(*value_cols), [*group_cols, "_range"]).select(
        *df.columns, *output_cols
    )
