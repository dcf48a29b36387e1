"""Shared helpers for top-k search within a bounded block of index entries.

Entries are ``(entry, vector)``. Queries are ``(query, vector, wanted, bar)``: each query returns its top ``wanted``
entries with a score of at least ``bar``. Scores are compared at ``decimals`` places, or exactly if that is None,
and ties go to the smaller entry ID. All other scores are discarded within the task.

Dense queries may also list ``excluded`` entries, and sparse queries may set ``below``, an upper bound on entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ELEMENTS_PER_BATCH = 2**18


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def tie_margin(magnitude, decimals: int | None):
    """Return how far a computed score can fall below one of the given magnitude and still tie with it."""
    return 1e-9 * magnitude + (0.0 if decimals is None else 2 * 10.0**-decimals)


def iter_bounded_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices whose total size fits the batch limit. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(
                ends, ends[start] - sizes[start] + _ELEMENTS_PER_BATCH, side="right"
            ),
        )
        yield slice(start, stop)
        start = stop


def look_up(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in a sorted array, and a mask of the keys that were found."""
    indices = np.searchsorted(sorted_keys, keys)
    return indices, (
        sorted_keys.take(indices, mode="clip") == keys
        if len(sorted_keys)
        else np.zeros(len(keys), bool)
    )


class Hits(NamedTuple):
    """Search hits as parallel arrays: the query's row index within its batch, the entry ID and the score."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def plus(self, other: Hits) -> Hits:
        return Hits(*map(np.concatenate, zip(self, other)))

    def take(self, indexer: np.ndarray) -> Hits:
        return Hits(*(values[indexer] for values in self))

    def best(self, top_k: np.ndarray, decimals: int | None) -> Hits:
        """Return each query's top-k hits, deduplicated by entry and sorted by query and rank."""
        hits = self.take(np.lexsort((-self.scores, self.ids, self.rows)))
        hits = hits.take(
            _differs_from_previous(hits.rows) | _differs_from_previous(hits.ids)
        )
        hits = hits.take(
            np.lexsort(
                (
                    -(hits.scores if decimals is None else hits.scores.round(decimals)),
                    hits.rows,
                )
            )
        )
        return hits.take(hits.ranks() <= top_k[hits.rows])

    def ranks(self) -> np.ndarray:
        return (
            np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows) + 1
        ).astype(np.int32)

    def as_batch(self, queries: pa.Array) -> pa.RecordBatch:
        columns = [queries.take(self.rows), self.ranks(), self.ids, self.scores]
        return pa.record_batch(columns, names=["query", "rank", "entry", "score"])


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
