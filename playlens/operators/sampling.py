"""Deterministic random sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.numbering import number_rows


def sample_exactly(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if ``df`` has at most that many.

    Each row's unique ``key`` is hashed with the seed and the lowest hashes are selected, so the sample does not
    depend on row order or partitioning. Rows are prefiltered by hash so that only likely candidates are shuffled.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    normalized_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    fraction = (size + 6 * math.sqrt(size) + 10) / n_rows
    while True:
        candidates = number_rows(
            df.filter(normalized_hash <= fraction), [normalized_hash, key], "_draw"
        )
        if candidates.count() >= size:
            return candidates.filter(F.col("_draw") <= size).drop("_draw")
        fraction *= 2
