"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.numbering import running_total


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per named quantile, linearly interpolated. Null and NaN are ignored.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. Instead, this counts each
    value, derives its rank range from a distributed running total, and uses a regular aggregation to select the
    values on either side of the target position.
    """
    counts = df.dropna(subset=[*keys, value_col]).groupBy(*keys, value_col).count()
    cumulative_counts = running_total(counts, keys, [value_col], "count")

    def quantile_expr(q: float) -> Column:
        position = (F.col("total_count") - 1) * q
        lower = F.min(
            F.when(F.col("running_count") > F.floor(position), F.col(value_col))
        )
        upper = F.min(
            F.when(F.col("running_count") > F.ceil(position), F.col(value_col))
        )
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return cumulative_counts.groupBy(*keys).agg(
        *[quantile_expr(q).alias(name) for name, q in quantiles.items()]
    )
