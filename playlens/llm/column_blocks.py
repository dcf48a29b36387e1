"""Task-level k-means operations on a column block: a batch of vectors restricted to one shard of the dimensions.

All arithmetic is exact integer arithmetic. Small values are multiplied as doubles, which represent them without loss;
larger values fall back to Python integers.
"""

from __future__ import annotations

import numpy as np

_MAX_EXACT_DOUBLE_INT = 2**53


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer dtype that fits, or to Python integers if the values need over 32 bits."""
    if (magnitude := _max_abs(values)) < 2**31:
        return values.astype(np.min_scalar_type(-magnitude - 1))
    return np.frompyfunc(int, 1, 1)(values)


def partial_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the squared distance from every point to every centroid over this shard's dimensions."""
    fits_double = (_max_abs(points) + _max_abs(centroids)) ** 2 * points.shape[
        1
    ] < _MAX_EXACT_DOUBLE_INT
    points, centroids = (
        matrix.astype(np.float64 if fits_double else object)
        for matrix in (points, centroids)
    )
    distances = (
        (points * points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids * centroids).sum(axis=1)
    )
    return (
        distances.astype(np.min_scalar_type(int(distances.max())))
        if fits_double
        else distances
    )


def add_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add two partial distance matrices, using a dtype wide enough to avoid overflow."""
    dtype = np.min_scalar_type(int(one.max()) + int(other.max()))
    return one.astype(dtype) + other.astype(dtype)


def nearest_centroids(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest cluster and its distance, breaking ties by lowest cluster id."""
    return downcast_integers(distances.argmin(axis=1)), distances.min(axis=1)


def cluster_sums(
    points: np.ndarray, clusters: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return one row per cluster with the sum of its points followed by their count, as Python integers."""
    order = np.argsort(clusters)
    cluster_ids, starts, counts = np.unique(
        clusters[order], return_index=True, return_counts=True
    )
    sums = np.zeros((n_clusters, points.shape[1] + 1), object)
    sums[cluster_ids, :-1] = np.add.reduceat(
        points[order], starts, dtype=np.promote_types(points.dtype, np.int64)
    )
    sums[cluster_ids, -1] = counts
    return sums


def moved(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the updated centroids: the floored mean of each cluster. An empty cluster keeps its centroid."""
    counts = sums[:, -1:]
    return downcast_integers(
        np.where(
            counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids.astype(object)
        )
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
