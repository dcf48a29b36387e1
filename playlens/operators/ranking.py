"""Deduplication and top-N selection. Rows are reduced map-side before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. Null keys are treated as equal."""
    return _keep_one_per_key(df, keys, order, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order``. Null keys are treated as equal."""
    return _keep_one_per_key(df, keys, order, F.max_by)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, ranked from 1.

    Spark plans the filter on the row number as a partial ``WindowGroupLimit`` below the shuffle, so each task
    sends at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order``, with a leading ``rank`` column. Only those rows reach the window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def top_n_groups(
    df: DataFrame, keys: Sequence[str], measure: Column, n: int
) -> DataFrame:
    """Return the top ``n`` groups by an aliased aggregate. Null keys are dropped; ties go to the smaller key."""
    totals = df.dropna(subset=list(keys)).groupBy(*keys).agg(measure)
    return top_n(totals, [F.desc(totals.columns[-1]), *keys], n)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )
