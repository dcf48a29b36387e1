"""Similarity search within one tile of shingle sets, using an R-tree over their count vectors.

Within a shingle group, the intersection of two sets is at most the smaller of their counts, and the union is at least
the larger. Summing over the groups gives an upper bound on their Jaccard similarity. Replacing one vector with the
corners of a bounding box extends the bound to every set in the box (Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes", 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playlens.llm.shingles import ShingleSets, SimilarityThreshold, size_levels
from playlens.llm.words import owners, concat_ranges
from playlens.operators.components import merge_roots

FANOUT = 8


class CountTree:
    """A bulk-loaded R-tree. The children of node ``i`` start at index ``i * FANOUT`` in the layer below."""

    def __init__(self, points: np.ndarray):
        self.order = _packing_order(points, np.arange(len(points)))
        low = high = points[self.order]
        self.layers = [(low, high)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            self.layers.append((low, high))

    def search(
        self, point: np.ndarray, threshold: SimilarityThreshold, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the indices of eligible points whose similarity upper bound with ``point`` meets the threshold."""
        nodes = np.zeros(1, np.int64)
        for height, (low, high) in reversed(list(enumerate(self.layers))):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(low)]
            if height == 0:
                nodes = nodes[eligible[self.order[nodes]]]
            max_overlap = np.minimum(high[nodes], point).sum(axis=1)
            min_union = np.maximum(low[nodes], point).sum(axis=1)
            nodes = nodes[threshold.is_reached(max_overlap, min_union)]
        return self.order[nodes]


class OverlapVerifier:
    """Computes exact overlaps. Sets are stored as deltas from the majority set, which are tiny for near-duplicates."""

    def __init__(self, sets: ShingleSets):
        n_sets = len(sets.sizes)
        distinct, shingle_ids, frequencies = np.unique(
            sets.shingles, return_inverse=True, return_counts=True
        )
        majority = np.arange(n_sets)[:, None] * len(distinct) + np.flatnonzero(
            2 * frequencies > n_sets
        )
        deltas = np.setxor1d(
            owners(sets.sizes) * len(distinct) + shingle_ids,
            majority.ravel(),
            assume_unique=True,
        )
        set_ids, self.departures = np.divmod(deltas, len(distinct))
        self.counts = np.bincount(set_ids, minlength=n_sets)
        self.starts = np.cumsum(self.counts) - self.counts
        self.sizes = sets.sizes
        self.marked = np.zeros(len(distinct), bool)

    def compare(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the probe set with each candidate set."""
        probe_delta = self.departures[self.starts[probe] :][: self.counts[probe]]
        counts = self.counts[candidates]
        self.marked[probe_delta] = True
        is_shared = self.marked[
            self.departures[concat_ranges(self.starts[candidates], counts)]
        ]
        self.marked[probe_delta] = False
        n_differing = (
            len(probe_delta)
            + counts
            - 2 * np.bincount(owners(counts)[is_shared], minlength=len(candidates))
        )
        overlap = (self.sizes[probe] + self.sizes[candidates] - n_differing) // 2
        return overlap, overlap + n_differing


def find_candidate_points(
    points: np.ndarray,
    threshold: SimilarityThreshold,
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
) -> np.ndarray:
    """Return the indices of points in any (probe, indexed) pair that has different labels and survives pruning."""
    entries = np.flatnonzero(is_indexed)
    is_candidate = np.zeros(len(points), bool)
    tree = CountTree(points[entries])
    entry_labels = labels[entries]
    for probe in np.flatnonzero(is_probe):
        # Skip pairs in which both points are already candidates.
        eligible = (entry_labels != labels[probe]) & ~(
            is_candidate[entries] & is_candidate[probe]
        )
        if eligible.any() and len(
            candidates := entries[tree.search(points[probe], threshold, eligible)]
        ):
            is_candidate[candidates] = is_candidate[probe] = True
    return np.flatnonzero(is_candidate)


def link_similar(
    sets: ShingleSets,
    level: int,
    threshold: SimilarityThreshold,
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges between labels that give the same connected components as all similar (probe, indexed) pairs.

    Pairs whose labels are already connected are skipped, so there are fewer edges than sets.
    """
    points = sets.grouped(np.arange(len(labels)), threshold.groups(level))[0].astype(
        np.int32
    )
    entries = np.flatnonzero(is_indexed)
    tree = CountTree(points[entries])
    verifier = OverlapVerifier(sets)
    unique_labels, label_idx = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    entry_labels = label_idx[entries]
    for probe in np.flatnonzero(is_probe):
        is_disconnected = root[entry_labels] != root[label_idx[probe]]
        if is_disconnected.any() and len(
            candidates := entries[
                tree.search(points[probe], threshold, is_disconnected)
            ]
        ):
            matches = candidates[
                threshold.is_reached(*verifier.compare(probe, candidates))
            ]
            root = merge_roots(
                root, np.full(len(matches), label_idx[probe]), label_idx[matches]
            )
    is_merged = unique_labels[root] != unique_labels
    return unique_labels[is_merged], unique_labels[root][is_merged]


def count_similar(
    sets: ShingleSets,
    level: int,
    threshold: SimilarityThreshold,
    weights: np.ndarray,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
    earlier_cells: pa.ListArray,
) -> np.ndarray:
    """Return the total weight of each set's matches across the similar (probe, indexed) pairs.

    A pair is handled by another tile if its larger set belongs to a different size level, or if the two sets share
    one of their ``earlier_cells``. Each pair is therefore counted once, however many cells it appears in.
    """
    set_ids = np.arange(len(weights))
    points = sets.grouped(set_ids, threshold.groups(level))[0].astype(np.int32)
    entries = np.flatnonzero(is_indexed)
    set_levels = size_levels(sets.sizes)
    tree = CountTree(points[entries])
    verifier = OverlapVerifier(sets)
    cells = earlier_cells.flatten().to_numpy()
    cell_set_ids = owners(earlier_cells.value_lengths().to_numpy())
    totals = np.zeros(len(weights), np.int64)
    for probe in np.flatnonzero(is_probe):
        eligible = (np.maximum(set_levels, set_levels[probe]) == level) & ~(
            is_probe & (set_ids <= probe)
        )
        eligible[
            cell_set_ids[np.isin(cells, earlier_cells[probe].values.to_numpy())]
        ] = False
        if eligible.any() and len(
            candidates := entries[
                tree.search(points[probe], threshold, eligible[entries])
            ]
        ):
            matches = candidates[
                threshold.is_reached(*verifier.compare(probe, candidates))
            ]
            totals[probe] += weights[matches].sum()
            totals[matches] += weights[probe]
    return totals


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by recursively splitting along the highest-variance axis at node boundaries."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _packing_order(points, indices[:split]),
            _packing_order(points, indices[split:]),
        ]
    )
