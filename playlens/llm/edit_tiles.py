"""Task-level edit distance matching for one tile of words, compared in blocks as padded code point matrices.

Two distinct words are one edit apart if and only if the lengths of their common prefix and suffix sum to at least the
longer word's length minus one. The output for each word is a match count and its best match, not a list of matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.llm.words import run_start_mask

# Number of parts each word is split into. A single edit changes only one of them.
PARTS = 3

# Maximum words per block. Blocks of long words are smaller, to limit the code point comparisons per block pair.
_BLOCK_WORDS = 48
_COMPARISONS_AT_A_TIME = 2**22

# Distinct sentinels outside the code point range, so padding never matches anything.
_LEFT_PADDING, _RIGHT_PADDING = -1, -2


def compare_tile(tile: pa.Table) -> pa.Table:
    """Compute ``(word, n_near, nearest, nearest_n)`` from ``(word, n, longer, part, cell, block, other_block)`` rows.

    Each word is compared with the words of the same cell in its ``other_block``. ``nearest`` is the most frequent word
    one edit away, with ties broken by code point order. Words with no match are omitted.
    """
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    words = _CodePoints(tile["word"])
    longer_len, part, cell, block = (
        tile[name].to_numpy() for name in ("longer", "part", "cell", "block")
    )
    cell_order = np.lexsort((cell, part, longer_len))
    group_ids = np.empty(len(tile), np.int64)
    group_ids[cell_order] = np.cumsum(
        run_start_mask(longer_len[cell_order], part[cell_order], cell[cell_order])
    )

    n_near = np.zeros(len(tile), np.int64)
    nearest = np.full(len(tile), len(tile))
    block_pair = block[0], tile["other_block"][0].as_py()
    for probe_block, candidate_block in {block_pair, block_pair[::-1]}:
        probes, candidates = (
            cell_order[block[cell_order] == block_id]
            for block_id in (probe_block, candidate_block)
        )
        for left, right in _iter_block_pairs(probes, candidates, longer_len, group_ids):
            is_match = _is_one_edit_apart(
                words, left, right, longer_len[left[0]], part[left, None]
            )
            is_match &= group_ids[left, None] == group_ids[right]
            n_near[left] += is_match.sum(axis=1)
            nearest[left] = np.minimum(
                nearest[left], np.where(is_match, right, len(tile)).min(axis=1)
            )

    matched = np.flatnonzero(n_near)
    best_matches = tile.take(nearest[matched])
    columns = [
        tile["word"].take(matched),
        n_near[matched],
        best_matches["word"],
        best_matches["n"],
    ]
    return pa.table(columns, ["word", "n_near", "nearest", "nearest_n"])


class _CodePoints:
    def __init__(self, words: pa.ChunkedArray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<i4"
        )

    def padded(
        self, rows: np.ndarray, width: int, padding: int, backwards: bool
    ) -> np.ndarray:
        indices = np.arange(width)
        lengths = self.lengths[rows, None]
        offsets = lengths - 1 - indices if backwards else indices
        return np.where(
            indices < lengths,
            self._points.take(self._starts[rows, None] + offsets, mode="clip"),
            padding,
        )


def _iter_block_pairs(
    probes: np.ndarray,
    candidates: np.ndarray,
    longer_len: np.ndarray,
    group_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split two arrays of row indices, both sorted by cell, into blocks and yield the pairs that can share a cell."""
    candidate_groups = group_ids[candidates]
    for length_bucket in np.split(
        probes, np.flatnonzero(run_start_mask(longer_len[probes]))
    )[1:]:
        block_size = max(
            1,
            min(
                _BLOCK_WORDS,
                math.isqrt(
                    _COMPARISONS_AT_A_TIME // (2 * longer_len[length_bucket[0]])
                ),
            ),
        )
        for left_start in range(0, len(length_bucket), block_size):
            left = length_bucket[left_start : left_start + block_size]
            start, stop = np.searchsorted(
                candidate_groups, [group_ids[left[0]], group_ids[left[-1]] + 1]
            )
            for right_start in range(start, stop, 2 * block_size):
                yield left, candidates[
                    right_start : min(right_start + 2 * block_size, stop)
                ]


def _is_one_edit_apart(
    words: _CodePoints,
    left: np.ndarray,
    right: np.ndarray,
    longer_len: int,
    part: np.ndarray,
) -> np.ndarray:
    """Flag the pairs that are one edit apart, have a maximum length of ``longer_len``, and first differ in ``part``.

    The last two conditions hold in exactly one of the cells a pair shares, which prevents double counting.
    """

    def common_affix_length(backwards: bool) -> np.ndarray:
        left_points = words.padded(left, longer_len + 1, _LEFT_PADDING, backwards)
        right_points = words.padded(right, longer_len + 1, _RIGHT_PADDING, backwards)
        return (left_points[:, None] != right_points).argmax(axis=2)

    prefix_len = common_affix_length(backwards=False)
    suffix_len = common_affix_length(backwards=True)
    has_expected_length = (
        np.maximum(words.lengths[left, None], words.lengths[right]) == longer_len
    )
    is_in_part = (longer_len * part // PARTS <= prefix_len) & (
        prefix_len < longer_len * (part + 1) // PARTS
    )
    return (
        (prefix_len + suffix_len >= longer_len - 1) & has_expected_length & is_in_part
    )
