"""Array functions for labels, token sequences and vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_labels(genres: Column, tags: Column) -> Column:
    """Return the sorted, distinct non-null elements of both arrays, or null if both arrays are null."""
    return F.sort_array(
        F.array_distinct(
            F.array_compact(F.coalesce(F.concat(genres, tags), genres, tags))
        )
    )


def null_to_empty_array(values: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def adjacent_pairs(values: Column) -> Column:
    """Return a ``(first, second)`` struct for each pair of consecutive elements."""
    num_pairs = F.greatest(F.size(values) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(values, 1, num_pairs).alias("first"),
        F.slice(values, 2, num_pairs).alias("second"),
    )


def cut(values: Column, chunk_size: int) -> Column:
    """Split ``values`` into chunks of ``chunk_size``; the last may be shorter. Return null for an empty array."""
    starts = F.sequence(F.lit(1), F.size(values), F.lit(chunk_size))
    return F.when(
        F.size(values) > 0,
        F.transform(starts, lambda start: F.slice(values, start, chunk_size)),
    )


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of a numeric vector, summing in double precision and in element order."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def collect_by_rank(value_col: str) -> Column:
    """Aggregate ``value_col`` into an array ordered by the ``rank`` column. Intended for small groups."""
    return F.sort_array(F.collect_list(F.struct("rank", value_col)))[value_col]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
