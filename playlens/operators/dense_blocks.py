"""Top-k search over a block of dense vectors, partitioned by norm and direction."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playlens.operators.blocks import (
    Hits,
    as_matrix,
    iter_bounded_slices,
    concatenated_ranges,
    look_up,
)
from playlens.operators.standings import Block, contenders

_VECTORS_PER_PARTITION = 1024

# Vectors are sorted by descending norm into groups that grow by this factor. Each group is then split by direction.
_GROUP_GROWTH = 4

# Safety margin, well above the floating-point error of a bound, relative to the largest norm that the bound covers.
_TOLERANCE = 1e-9

# Approximate dot products flush smaller components to zero, because subnormal float32 arithmetic is slow.
_FLUSH_TO_ZERO_THRESHOLD = 1e-15


class DenseBlock(Block):
    """A block of fixed-size numeric vectors, where ``entry`` lists the entries that share each vector.

    Vectors are deduplicated before scoring. An entry with several vectors gets its highest score.
    """

    def __init__(self, entries: pa.Table, decimals: int | None):
        self.decimals, vectors = decimals, as_matrix(entries["vector"].combine_chunks())
        _, unique_idx, inverse = np.unique(
            vectors.view(f"V{vectors[0].nbytes}")[:, 0], True, True
        )
        vector_idx, ids = _flatten_lists(entries["entry"].combine_chunks())
        self.ids, entry_idx = np.unique(ids, return_inverse=True)
        vector_idx, entry_idx = np.divmod(
            np.unique(inverse[vector_idx] * len(self.ids) + entry_idx), len(self.ids)
        )
        vectors = vectors[unique_idx]
        self.parts = [
            _VectorPartition.of(vectors, partition)
            for partition in _partition_vectors(vectors)
        ]
        # All entries tie for a zero query, so it is scored only against a sentinel zero vector shared by all entries.
        self.by_dimension = np.pad(vectors.T, ((0, 0), (0, 1))).copy()
        self.numbers = np.concatenate([entry_idx, np.arange(len(self.ids))])
        self.n_numbers = np.append(
            np.bincount(vector_idx, minlength=len(vectors)), len(self.ids)
        )
        self.first_number = np.cumsum(self.n_numbers) - self.n_numbers

    def candidates(
        self, queries: pa.RecordBatch, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Yield candidate hits, taking only enough entries per vector to fill a query's top-k after exclusions."""
        vectors = as_matrix(queries["vector"])
        wanted = queries["wanted"].to_numpy()
        excluded = self._excluded(queries)
        max_hits = wanted + np.bincount(
            excluded // len(self.ids), minlength=len(wanted)
        )
        by_dimension = vectors.T.copy()
        for rows, vector_idx in self._contenders(
            vectors, thresholds, int(wanted.max(initial=1))
        ):
            # Rounding in a matrix product depends on its shape. Sum in a fixed order so that equal vectors tie.
            scores = sum(
                x[rows] * y[vector_idx] for x, y in zip(by_dimension, self.by_dimension)
            )
            counts = np.minimum(self.n_numbers[vector_idx], max_hits[rows])
            for chunk in iter_bounded_slices(counts):
                entry_idx = self.numbers[
                    concatenated_ranges(
                        self.first_number[vector_idx[chunk]], counts[chunk]
                    )
                ]
                hits = Hits(
                    np.repeat(rows[chunk], counts[chunk]),
                    self.ids[entry_idx],
                    np.repeat(scores[chunk], counts[chunk]),
                )
                yield hits.take(
                    ~look_up(excluded, hits.rows * len(self.ids) + entry_idx)[1]
                )

    def _contenders(
        self, vectors: np.ndarray, thresholds: np.ndarray, wanted: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate query rows and vector indices, pruning partitions that cannot meet a query's threshold."""
        norms = np.linalg.norm(vectors, axis=1)
        zero_rows = np.flatnonzero(norms == 0)
        active_rows = np.flatnonzero(norms)
        yield zero_rows, np.full(len(zero_rows), len(self.n_numbers) - 1)
        directions = _to_float32(vectors / np.where(norms > 0, norms, 1)[:, None])
        for partition in self.parts:
            active_rows = active_rows[
                norms[active_rows] * partition.ceiling >= thresholds[active_rows]
            ]
            candidate_rows = active_rows[
                partition.bound(vectors[active_rows]) >= thresholds[active_rows]
            ]

            def scale_thresholds(
                rows: np.ndarray, scale: float = partition.scale
            ) -> np.ndarray:
                return thresholds[rows] / norms[rows] / scale

            for rows, columns in contenders(
                directions, candidate_rows, partition.rough, scale_thresholds, wanted
            ):
                yield rows, partition.members[columns]

    def _excluded(self, queries: pa.RecordBatch) -> np.ndarray:
        """Encode the excluded (query row, entry) pairs in this block as sorted integer keys."""
        if "excluded" not in queries.column_names:
            return np.empty(0, np.int64)
        rows, ids = _flatten_lists(queries["excluded"])
        entry_idx, in_block = look_up(self.ids, ids)
        return np.sort(rows[in_block] * len(self.ids) + entry_idx[in_block])


class _VectorPartition(NamedTuple):
    """A subset of vectors and their bounding box along their principal ``axes``.

    ``rough`` holds the vectors divided by ``scale``, as float32. ``ceiling`` is an upper bound on the vector norms
    in this partition and all later ones.
    """

    members: np.ndarray
    ceiling: float
    scale: float
    rough: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    half_widths: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, partition: tuple[np.ndarray, float]
    ) -> _VectorPartition:
        members, max_norm = partition
        subset = vectors[members]
        scale = np.linalg.norm(subset, axis=1).max() or 1.0
        axes = _principal_axes(subset)
        projected = subset @ axes
        low = projected.min(axis=0)
        high = projected.max(axis=0)
        bounding_box = (
            axes @ (low + high) / 2,
            axes,
            (high - low) / 2 + _TOLERANCE * scale,
        )
        return cls(
            members,
            max_norm * (1 + _TOLERANCE),
            scale,
            _to_float32(subset / scale),
            *bounding_box,
        )

    def bound(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self.centre + np.abs(queries @ self.axes) @ self.half_widths


def _partition_vectors(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each partition's vector indices and the maximum norm in its group."""

    def split_recursively(members: np.ndarray) -> Iterator[np.ndarray]:
        if len(members) <= _VECTORS_PER_PARTITION:
            yield members
            return
        subset = vectors[members]
        for half in np.array_split(
            members[np.argsort(subset @ _principal_axes(subset)[:, -1])], 2
        ):
            yield from split_recursively(half)

    norms = np.linalg.norm(vectors, axis=1)
    remaining, group_size = np.argsort(-norms), _VECTORS_PER_PARTITION
    while len(remaining):
        yield from (
            (members, norms[remaining[0]])
            for members in split_recursively(remaining[:group_size])
        )
        remaining, group_size = remaining[group_size:], group_size * _GROUP_GROWTH


def _principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Return the principal axes as orthonormal columns, in ascending order of variance."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1]


def _to_float32(scaled: np.ndarray) -> np.ndarray:
    return np.where(np.abs(scaled) < _FLUSH_TO_ZERO_THRESHOLD, 0, scaled).astype(
        np.float32
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element. Null lists are treated as empty."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )
