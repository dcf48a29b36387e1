"""An inverted index over a block of sparse unit vectors, searched with lossless pruning.

Terms are ordered by ascending frequency. The score of two vectors is at most the product of their *suffix norms*,
the L2 norms from their first shared term onward. Each posting list is therefore sorted by descending suffix norm, and
a query scans it only while that bound reaches its score threshold (based on Anastasiu and Karypis, "L2AP: Fast Cosine
Similarity Search with Prefix L-2 Norm Bounds", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.operators.blocks import (
    Hits,
    iter_bounded_slices,
    concatenated_ranges,
    look_up,
)
from playlens.operators.standings import Block, contenders

# Terms with more postings than this are scored by dense matrix multiplication, up to _MAX_COMMON_TERMS of them.
_RARE_POSTINGS = 64
_MAX_COMMON_TERMS = 512

_POSTINGS_PER_PARTITION = 512

# Safety margin added to squared suffix norms, well above any rounding error.
_TOLERANCE = 1e-6


class _SparseElements(NamedTuple):
    """Flattened sparse vector elements, sorted by vector and term index.

    ``sizes`` is the element count per vector. ``owners`` and ``remaining`` are each element's row and suffix norm.
    """

    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    remaining: np.ndarray

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each element of the given vectors, its vector's position in ``rows`` and its own index."""
        sizes = self.sizes[rows]
        return np.repeat(np.arange(len(rows)), sizes), concatenated_ranges(
            self.starts[rows], sizes
        )

    def matrix(self, rows: np.ndarray, first_term: int, n_terms: int) -> np.ndarray:
        """Return the given vectors as a dense float32 matrix, from ``first_term`` onward."""
        matrix, (positions, element_indices) = np.zeros(
            (len(rows), n_terms - first_term), np.float32
        ), self.of(rows)
        columns = self.terms[element_indices] - first_term
        in_suffix = columns >= 0
        matrix[positions[in_suffix], columns[in_suffix]] = self.weights[
            element_indices[in_suffix]
        ]
        return matrix


class SparseBlock(Block):
    """An index block of vectors stored as arrays of ``(term, weight)`` structs. Duplicate entries are listed once.

    ``stretch`` limits the scan depth to that many postings per term, so setting it may miss some matches.
    """

    def __init__(self, entries: pa.Table, decimals: int, stretch: int | None = None):
        self.decimals = decimals
        self.ids = entries["entry"].to_numpy()
        vectors = entries["vector"].combine_chunks()
        counts = pa.Table.from_struct_array(
            pc.value_counts(vectors.flatten().field("term"))
        )
        counts = counts.sort_by([("counts", "ascending"), ("values", "ascending")])
        self.terms = counts["values"].combine_chunks()
        n_postings = counts["counts"].to_numpy()
        self.first_posting = np.cumsum(n_postings) - n_postings
        self.n_followed = (
            n_postings if stretch is None else np.minimum(n_postings, stretch)
        )
        self.first_common = max(
            int((n_postings <= _RARE_POSTINGS).sum()),
            len(self.terms) - _MAX_COMMON_TERMS,
        )

        self.cells = elements = self._cells(vectors)
        postings = np.argsort(
            elements.terms - elements.remaining.astype(np.float64) / 2, kind="stable"
        )
        self.posting_owners = elements.owners[postings]
        self.posting_remaining = elements.remaining[postings]

    def candidates(self, queries: pa.RecordBatch, bars: np.ndarray) -> Iterator[Hits]:
        """Yield each scored candidate pair once, at its first shared term."""
        query_elements = self._cells(queries["vector"])
        n_terms = len(self.terms)
        query_term_keys = (
            query_elements.owners.astype(np.int64) * n_terms + query_elements.terms
        )
        by_term = np.argsort(query_elements.terms, kind="stable")
        rare, *common = np.split(
            by_term,
            np.searchsorted(
                query_elements.terms[by_term], np.arange(self.first_common, n_terms)
            ),
        )
        max_k = int(queries["wanted"].to_numpy().max(initial=1))
        candidate_pairs = chain(
            self._under_rare_terms(query_elements, rare, bars),
            self._under_common_terms(query_elements, common, bars, max_k),
        )
        for query_rows, entry_rows, terms in candidate_pairs:
            if "below" in queries.column_names:
                is_allowed = (
                    self.ids[entry_rows] < queries["below"].to_numpy()[query_rows]
                )
                query_rows = query_rows[is_allowed]
                entry_rows = entry_rows[is_allowed]
                terms = terms[is_allowed]
            for chunk in iter_bounded_slices(self.cells.sizes[entry_rows]):
                chunk_query_rows, (pairs, element_indices) = query_rows[chunk].astype(
                    np.int64
                ), self.cells.of(entry_rows[chunk])
                matches, is_shared = look_up(
                    query_term_keys,
                    chunk_query_rows[pairs] * n_terms
                    + self.cells.terms[element_indices],
                )
                pairs = pairs[is_shared]
                element_indices = element_indices[is_shared]
                matches = matches[is_shared]
                scores = np.bincount(
                    pairs,
                    query_elements.weights[matches]
                    * self.cells.weights[element_indices],
                    len(chunk_query_rows),
                )
                n_earlier_terms = np.bincount(
                    pairs[self.cells.terms[element_indices] < terms[chunk][pairs]],
                    minlength=len(chunk_query_rows),
                )
                yield Hits(chunk_query_rows, self.ids[entry_rows[chunk]], scores).take(
                    n_earlier_terms == 0
                )

    def _under_rare_terms(
        self,
        query_elements: _SparseElements,
        element_indices: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query rows, entry rows and terms for pairs that share a rare term and may reach the threshold."""
        counts = self.n_followed[query_elements.terms[element_indices]]
        for chunk in iter_bounded_slices(counts):
            postings = concatenated_ranges(
                self.first_posting[query_elements.terms[element_indices[chunk]]],
                counts[chunk],
            )
            repeated_indices = np.repeat(element_indices[chunk], counts[chunk])
            is_candidate = (
                query_elements.remaining[repeated_indices]
                * self.posting_remaining[postings]
                >= thresholds[query_elements.owners[repeated_indices]]
            )
            yield query_elements.owners[
                repeated_indices[is_candidate]
            ], self.posting_owners[postings[is_candidate]], query_elements.terms[
                repeated_indices[is_candidate]
            ]

    def _under_common_terms(
        self,
        query_elements: _SparseElements,
        indices_by_term: list[np.ndarray],
        thresholds: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query rows, entry rows and terms for common terms, scoring posting lists in dense matrix chunks."""
        query_matrix = query_elements.matrix(
            np.arange(len(thresholds)), self.first_common, len(self.terms)
        )
        for column, element_indices in enumerate(indices_by_term):
            term = self.first_common + column
            end = self.first_posting[term] + self.n_followed[term]
            for start in range(self.first_posting[term], end, _POSTINGS_PER_PARTITION):
                element_indices = element_indices[
                    query_elements.remaining[element_indices]
                    * self.posting_remaining[start]
                    >= thresholds[query_elements.owners[element_indices]]
                ]
                if not len(element_indices):
                    break
                entry_rows = self.posting_owners[
                    start : min(start + _POSTINGS_PER_PARTITION, end)
                ]
                entry_matrix = self.cells.matrix(entry_rows, term, len(self.terms))
                for query_rows, columns in contenders(
                    query_matrix[:, column:],
                    query_elements.owners[element_indices],
                    entry_matrix,
                    thresholds.take,
                    k,
                ):
                    yield query_rows, entry_rows[columns], np.full(
                        len(query_rows), term
                    )

    def _cells(self, vectors: pa.ListArray) -> _SparseElements:
        """Flatten vectors into elements with suffix norms, dropping terms that are not in this block."""
        elements = vectors.flatten()
        rows = np.repeat(
            np.arange(len(vectors), dtype=np.int32), vectors.value_lengths().to_numpy()
        )
        terms = pc.index_in(elements.field("term"), self.terms).fill_null(-1).to_numpy()
        order = np.argsort(
            rows.astype(np.int64) * len(self.terms) + terms, kind="stable"
        )
        order = order[terms[order] >= 0]
        rows = rows[order]
        terms = terms[order]
        weights = elements.field("weight").to_numpy()[order]
        sizes = np.bincount(rows, minlength=len(vectors))
        ends = np.cumsum(sizes)
        cumulative_squares = np.cumsum(np.append(0, weights**2))
        suffix_norms = np.sqrt(
            np.repeat(cumulative_squares[ends] + _TOLERANCE, sizes)
            - cumulative_squares[:-1]
        ).astype(np.float32)
        return _SparseElements(ends - sizes, sizes, rows, terms, weights, suffix_norms)
