"""Task-level cosine similarity search between two tiles of vectors, with early pruning by upper bounds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Pairs are compared in square blocks of this size, which fit in the CPU cache.
BLOCK_SIZE = 256

# Upper bounds are checked after these fractions of the dimensions.
STAGES = (1 / 4, 1 / 2)

# Much larger than the rounding error of a rotation, so that pruning never drops a true match.
TOLERANCE = 1e-9


class Tile:
    """The original vectors, and their unit vectors in a basis whose leading dimensions carry the most energy."""

    def __init__(self, vectors: np.ndarray, basis: np.ndarray):
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        rotated = vectors / self.norms[:, None]
        rotated[:, : len(basis)] = rotated[:, : len(basis)] @ basis
        boundaries = [0, *(round(fraction * vectors.shape[1]) for fraction in STAGES)]
        # Each stage holds its own dimensions, followed by the norm of the remaining dimensions.
        self.stages = [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in pairwise(boundaries)
        ]

    def blocks(self) -> list[np.ndarray]:
        """Return the row indices of each block."""
        return np.split(
            np.arange(len(self.vectors)),
            range(BLOCK_SIZE, len(self.vectors), BLOCK_SIZE),
        )


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs with cosine similarity >= ``threshold``, block by block. A self-join yields each pair once."""
    right_blocks = right.blocks()
    for block_idx, rows in enumerate(left.blocks()):
        for columns in right_blocks[block_idx if left is right else 0 :]:
            left_idx, right_idx = _compare_blocks(left, rows, right, columns, threshold)
            if left is right:
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            if len(left_idx):
                yield left_idx, right_idx


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to float64 rows, scaling each by a power of two so that squaring cannot overflow."""
    flat = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).flatten()
    matrix = (
        flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def as_unit_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to L2-normalized rows."""
    matrix = as_matrix(column)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_blocks(
    left: Tile, rows: np.ndarray, right: Tile, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs, pruning by Cauchy-Schwarz: remaining dimensions add at most the product of their norms."""
    partial_dot = None
    for left_stage, right_stage in zip(left.stages, right.stages):
        upper_bound = left_stage[rows] @ right_stage[columns].T
        if partial_dot is not None:
            upper_bound += partial_dot
        is_candidate = upper_bound >= threshold - TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            return rows, columns
        partial_dot = upper_bound[row_mask][:, column_mask] - np.outer(
            left_stage[rows, -1], right_stage[columns, -1]
        )
    cosines = (
        left.vectors[rows]
        @ right.vectors[columns].T
        / np.outer(left.norms[rows], right.norms[columns])
    )
    left_idx, right_idx = np.nonzero(cosines >= threshold)
    return rows[left_idx], columns[right_idx]
