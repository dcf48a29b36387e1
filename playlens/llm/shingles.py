"""Sets of word shingles and their hashing into groups, for use inside tasks."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playlens.llm.words import (
    Words,
    distinct_per_list,
    mix64,
    owners,
    concat_ranges,
    sequence_hashes,
)

# Level 0 holds the sets of up to this many shingles, and every further level doubles the size.
LEVEL_0_SIZE = 16


class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes, one set after the other.

    A-Z count as a-z. A text with fewer words than a shingle has them all as its one shingle.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_words: int):
        words = Words(texts)
        hashes = words.hashes(fold_case=True)
        counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        # Zeros after every text complete the shingle of a short one.
        starts = words.bounds[:-1] + shingle_words * np.arange(len(counts))
        padded = np.zeros(len(hashes) + shingle_words * len(counts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = hashes
        shingles = sequence_hashes(padded, concat_ranges(starts, counts), shingle_words)
        self.shingles, self.sizes = distinct_per_list(shingles, counts)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit hashes of every set."""
        return _segment_sums(self.shingles, self.sizes), _segment_sums(
            mix64(self.shingles), self.sizes
        )

    def grouped(self, chosen: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the shingles of the chosen sets into groups: per set and group, their number and their joint hash."""
        sizes = self.sizes[chosen]
        shingles = self.shingles[concat_ranges(self.starts[chosen], sizes)]
        # The group rises with the hash, so the shingles of a group lie together.
        group = ((shingles >> np.uint64(32)).view(np.int64) * groups) >> 32
        counts = np.bincount(
            owners(sizes) * groups + group, minlength=len(sizes) * groups
        )
        return counts.reshape(-1, groups), _segment_sums(shingles, counts).reshape(
            -1, groups
        )


class SimilarityThreshold(NamedTuple):
    """When two texts are similar, and what follows for the sizes of their sets. All of it is integer arithmetic."""

    shingle_words: int
    threshold: Fraction

    def is_reached(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Whether ``overlap / union`` is at least the threshold."""
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """The size of the largest set that can be similar to a set of each size."""
        return sizes * self.threshold.denominator // self.threshold.numerator

    def differences(self, level: int) -> int:
        """The most shingles that can belong to just one of two similar sets of this level or below."""
        return int(
            2 * (LEVEL_0_SIZE << level) * (1 - self.threshold) / (1 + self.threshold)
        )

    def groups(self, level: int) -> int:
        """How many groups a level has: more than can differ, with some to spare for boilerplate."""
        return self.differences(level) * 5 // 4 + 8


def size_levels(sizes: np.ndarray) -> np.ndarray:
    """The level of a set of each size."""
    return np.searchsorted(LEVEL_0_SIZE << np.arange(40), sizes)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=running[1:])
    stops = np.cumsum(counts)
    return running[stops] - running[stops - counts]
