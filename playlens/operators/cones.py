"""Cone index that groups vectors into cells by direction and prunes the buckets of cells a query must search.

Each entry is assigned to the nearest of a sampled set of *axes*. A cell holds the entries of one axis that have a
similar norm and a similar angle to it. The angle between a query and any entry in a cell is at least the query's angle
to the axis minus the cell's maximum angle, which bounds the score even if all vectors have the same norm (based on
Ram and Gray, "Maximum Inner-Product Search using Cone Trees", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.blocks import as_matrix
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize

# Once the number of axes reaches the maximum or the broadcast limit, cells grow instead.
_ENTRIES_PER_AXIS = 64
_MAX_AXES = 2**14

# Each sampling round favors entries far from all existing axes, so that small clusters get their own axis.
_SAMPLING_ROUNDS = 3

# Bin width for the angle to the axis. Each bin is a separate cell, so an outlier widens only its own cell.
_RING_RADIANS = math.radians(15)

# A query is replicated to every tile of its buckets. Above this many tiles, its bucket list is null instead.
_MAX_TILES = 16

# Safety margin, well above the floating-point error of a cosine.
_TOLERANCE = 1e-6

_COSINES_PER_BATCH = 2**20


class _Axes(NamedTuple):
    directions: np.ndarray
    lengths: np.ndarray
    bands: np.ndarray


class _Cells(NamedTuple):
    """Per-cell statistics, sorted by bucket. ``cosine`` is the cosine of the cell's maximum angle."""

    axis: np.ndarray
    cosine: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    size: np.ndarray
    bucket: np.ndarray


class ConeIndex:
    """Index that assigns a ``bucket`` to each row of a materialized, non-empty ``(entry, vector, length, band)`` table.

    A band is a range of vector norms. Adjacent cells share a bucket until it has ``limits.block_rows`` entries.
    A query that prunes too few buckets gets a null bucket list and needs a fallback search.
    """

    def __init__(self, entries: DataFrame, limits: SearchLimits):
        axes, assigned = _assign_to_axes(entries, limits)
        ring = F.floor(F.acos("cosine") / _RING_RADIANS)
        assigned = assigned.withColumn("ring", ring)
        cell_keys = ["band", "ring", "axis"]
        bounds = (
            F.min("cosine").alias("cosine"),
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
        )
        # An axis only has entries from its own band, so there are at most 13 cells for each axis and each band.
        cells = (
            assigned.groupBy(*cell_keys)
            .agg(F.count("*").alias("size"), *bounds)
            .toArrow()
        )
        cells = cells.sort_by([(name, "ascending") for name in cell_keys])
        cells = cells.append_column(
            "bucket",
            pa.array(_pack_into_buckets(cells["size"].to_pylist(), limits.block_rows)),
        )

        spark = entries.sparkSession
        self._block_rows = limits.block_rows
        buckets = spark.createDataFrame(cells.select([*cell_keys, "bucket"]))
        self.entries = assigned.join(F.broadcast(buckets), cell_keys).select(
            "entry", "vector", "bucket"
        )
        self._shared = spark.sparkContext.broadcast(
            (tuple(axes), [cells[name].to_numpy() for name in _Cells._fields])
        )

    def home_buckets(self) -> Column:
        """Return the buckets of the axis that scores highest against the query's ``vector``."""

        def is_best_axis(
            axes: _Axes, cells: _Cells, cosines: np.ndarray, *_: np.ndarray
        ) -> np.ndarray:
            return cells.axis == (cosines * axes.lengths).argmax(axis=1, keepdims=True)

        return self._buckets_with(is_best_axis)

    def promising_buckets(self) -> Column:
        """Return the buckets whose score upper bound for the query's ``vector`` meets its threshold, ``bar``."""

        def can_meet_threshold(
            _: _Axes,
            cells: _Cells,
            cosines: np.ndarray,
            norms: np.ndarray,
            thresholds: np.ndarray,
        ):
            axis_cosines = cosines[:, cells.axis]
            axis_sines = np.sqrt(1 - cosines**2)[:, cells.axis]
            boundary_cosines = axis_cosines * cells.cosine + axis_sines * np.sqrt(
                1 - cells.cosine**2
            )
            max_cosines = (
                np.where(axis_cosines >= cells.cosine, 1, boundary_cosines) + _TOLERANCE
            )
            return (
                norms
                * max_cosines
                * np.where(max_cosines > 0, cells.longest, cells.shortest)
                >= thresholds
            )

        return self._buckets_with(can_meet_threshold)

    def _buckets_with(self, cell_predicate: Callable[..., np.ndarray]) -> Column:
        index_bc = self._shared
        block_rows = self._block_rows

        @F.arrow_udf("array<bigint>")
        def select_buckets(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            axes = _Axes(*index_bc.value[0])
            cells = _Cells(*index_bc.value[1])
            (directions, norms), thresholds = (
                _normalize_rows(as_matrix(vectors)),
                thresholds.to_numpy()[:, None],
            )
            starts = np.unique(cells.bucket, return_index=True)[1]
            counts = [[0]]
            bucket_ids = []
            n_tiles = np.ceil(np.add.reduceat(cells.size, starts) / block_rows)
            over_limit = np.zeros(len(vectors), bool)
            for rows in _batch_slices(
                len(vectors), max(len(cells.axis), len(axes.bands))
            ):
                cosines = np.clip(directions[rows] @ axes.directions.T, -1, 1)
                cell_mask = cell_predicate(
                    axes, cells, cosines, norms[rows], thresholds[rows]
                )
                bucket_mask = np.logical_or.reduceat(cell_mask, starts, axis=1)
                over_limit[rows] = bucket_mask @ n_tiles > _MAX_TILES
                bucket_mask[over_limit[rows]] = False
                counts.append(bucket_mask.sum(axis=1))
                bucket_ids.append(bucket_mask.nonzero()[1])
            offsets = np.concatenate(counts).cumsum()
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(bucket_ids), mask=pa.array(over_limit)
            )

        return select_buckets("vector", "bar")


def _assign_to_axes(
    entries: DataFrame, limits: SearchLimits
) -> tuple[_Axes, DataFrame]:
    """Return sampled axes and the materialized entries with their nearest ``axis`` and ``cosine`` similarity to it."""
    n_entries, n_dims = entries.agg(F.count("*"), F.max(F.size("vector"))).first()
    max_axes = min(
        n_entries // _ENTRIES_PER_AXIS, limits.broadcast_elements // n_dims, _MAX_AXES
    )
    axes_per_round = max(1, max_axes // _SAMPLING_ROUNDS)
    weight = (1 - F.col("cosine")) ** 2
    assigned = entries.withColumn("cosine", F.lit(0.0))
    samples = []
    for round_index in range(_SAMPLING_ROUNDS):
        sample_key = F.try_divide(
            F.xxhash64(F.lit(round_index), "vector") / 2.0**64 + 0.5, weight
        )
        # Weighted sampling keeps the smallest keys. Prefilter so that tasks emit only a few more rows than needed.
        candidates = assigned.filter(
            sample_key * assigned.agg(F.sum(weight)).scalar() <= 2 * axes_per_round + 40
        )
        samples.append(
            candidates.orderBy(sample_key)
            .limit(axes_per_round)
            .select("vector", "band")
            .toArrow()
        )
        axes = _order_by_proximity(pa.concat_tables(samples, promote_options="default"))
        assigned = materialize(
            entries.withColumn("nearest", _nearest_axis(entries, axes))
        )
        assigned = assigned.select(*entries.columns, "nearest.*")
    return axes, assigned


def _order_by_proximity(samples: pa.Table) -> _Axes:
    """Order axes by greedy nearest-neighbor traversal, so that a cluster's cells end up in few buckets."""
    directions, norms = _normalize_rows(as_matrix(samples["vector"].combine_chunks()))
    order = [0]
    unvisited = np.ones(len(samples), bool)
    while len(order) < len(samples):
        unvisited[order[-1]] = False
        order.append(
            np.where(unvisited, directions @ directions[order[-1]], -2).argmax()
        )
    return _Axes(directions[order], norms[order, 0], samples["band"].to_numpy()[order])


def _nearest_axis(entries: DataFrame, axes: _Axes) -> Column:
    """Return ``(axis, cosine)`` for the nearest axis in each entry's band, or the first axis if the band has none."""
    axes_bc = entries.sparkSession.sparkContext.broadcast(tuple(axes))

    @F.arrow_udf("axis bigint, cosine double")
    def find_nearest(vectors: pa.Array, bands: pa.Array) -> pa.Array:
        all_axes, (directions, _), bands = (
            _Axes(*axes_bc.value),
            _normalize_rows(as_matrix(vectors)),
            bands.to_numpy()[:, None],
        )
        axis = np.zeros(len(vectors), np.int64)
        for rows in _batch_slices(len(vectors), len(all_axes.bands)):
            axis[rows] = np.where(
                bands[rows] == all_axes.bands,
                directions[rows] @ all_axes.directions.T,
                -2,
            ).argmax(1)
        cosine = np.clip((directions * all_axes.directions[axis]).sum(axis=1), -1, 1)
        return pa.StructArray.from_arrays([axis, cosine], ["axis", "cosine"])

    return find_nearest("vector", "band")


def _pack_into_buckets(sizes: list[int], capacity: int) -> list[int]:
    """Assign consecutive cells to buckets. A bucket exceeds ``capacity`` only if a single cell does."""
    buckets, bucket, bucket_size = [], 0, 0
    for size in sizes:
        if bucket_size and bucket_size + size > capacity:
            bucket, bucket_size = bucket + 1, 0
        buckets.append(bucket)
        bucket_size += size
    return buckets


def _normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms as a column vector. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1), norms


def _batch_slices(n_rows: int, width: int) -> list[slice]:
    step = max(1, _COSINES_PER_BATCH // width)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
