"""A sort-merge range join that matches keys to their prefixes using a sweep line.

Strings sharing a prefix form an interval in sort order, and these intervals are either nested or disjoint. Interval
endpoints are sorted together with the keys. The sweep pushes a prefix onto a stack at the start of its interval and
pops it at the end, so the stack at a key's position holds its matching prefixes.

Events are range-partitioned into similar sizes. Each partition is swept independently, starting with the intervals
still open from earlier partitions. Equal keys can span partitions, which avoids skew, and neither side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.scratch import materialize

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every string that starts with the prefix.
_MAX_KEY_SUFFIX = b"\xff"

_PUSH, _LOOK, _POP = 1, 0, -1


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Match ``(key, point)`` rows against ``(prefix, value)`` rows and return ``(point, stack)``.

    ``stack`` lists the values of the key's matching prefixes, from shortest to longest. Prefixes must be distinct.
    """
    prefix = F.col("prefix").cast("binary")
    endpoints = F.array(
        _make_event(prefix, _PUSH),
        _make_event(F.concat(prefix, F.lit(_MAX_KEY_SUFFIX)), _POP),
    )
    lookups = points.select(
        F.inline(F.array(_make_event(F.col("key").cast("binary"), _LOOK))), "point"
    )
    events = prefixes.select(F.inline(endpoints), prefix, "value").unionByName(
        lookups, allowMissingColumns=True
    )
    sort_cols = [F.col("key"), F.desc("step")]
    # Materialize because Spark would sample different partition boundaries on recomputation.
    events = materialize(
        events.repartitionByRange(*sort_cols, "point").withColumn(
            "range", F.spark_partition_id()
        )
    )
    events = events.unionByName(
        _replicate_prefixes_across_ranges(events), allowMissingColumns=True
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    height = F.sum("step").over(running_window).alias("height")
    max_height = (
        events.filter(F.col("step") != _LOOK)
        .select(height)
        .agg(F.max("height"))
        .first()[0]
        or 1
    )
    slots = [
        F.last(
            F.when(
                (F.col("step") == _PUSH) & (F.col("height") == slot), F.col("value")
            ),
            True,
        ).over(running_window)
        for slot in range(1, max_height + 1)
    ]
    with_stack = events.select("*", height).withColumn(
        "stack", F.slice(F.array(*slots), 1, F.col("height").cast("int"))
    )
    return with_stack.filter(F.col("step") == _LOOK).select("point", "stack")


def _replicate_prefixes_across_ranges(events: DataFrame) -> DataFrame:
    """Emit an extra push event for each prefix in every subsequent partition that its interval overlaps."""
    intervals = events.filter(F.col("step") != _LOOK).groupBy("prefix", "value")
    cross_partition = intervals.agg(
        F.min("range").alias("first"), F.max("range").alias("last")
    ).filter("first < last")
    target_range = F.explode(F.sequence(F.col("first") + 1, "last")).alias("range")
    return cross_partition.select(
        F.col("prefix").alias("key"), F.lit(_PUSH).alias("step"), "value", target_range
    )


def _make_event(key: Column, step: int) -> Column:
    return F.struct(key.alias("key"), F.lit(step).alias("step"))
