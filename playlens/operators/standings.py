"""Sequential search over bounded index blocks, keeping only the running top-k hits of each query.

The query and entry schemas are described in ``blocks``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from playlens.operators.blocks import Hits, tie_margin

# Sentinel for ``wanted``: emit every entry that reaches the query's threshold, unranked and as it is found.
ALL_ENTRIES = 2**31 - 1

# Per-task memory limits on queries, top-k result slots and approximate scores.
_QUERIES_PER_BATCH = 2**15
_RESULT_SLOTS_PER_BATCH = 2**18
PLACES_BETWEEN_BLOCKS = 2**22
_SCORES_PER_BATCH = 2**19


class Block(ABC):
    """A block of entries, indexed so that a query can skip most of those below its score threshold."""

    decimals: int | None

    @abstractmethod
    def candidates(self, queries: pa.RecordBatch, bars: np.ndarray) -> Iterator[Hits]:
        """Yield exactly scored hits, including all that can enter the top k.

        The caller may raise the score thresholds in ``bars`` in place during iteration.
        """

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Search this block and yield batches of ``(query, rank, entry, score)``."""
        return search_blocks([(self, None, queries)], most_places=0)


def search_blocks(
    block_pairs: Iterable[tuple[Block, Hashable, pa.RecordBatch]],
    most_places: int = PLACES_BETWEEN_BLOCKS,
) -> Iterator[pa.RecordBatch]:
    """Search each block with its paired query batch, given as ``(block, batch key, queries)``.

    A batch whose key recurs resumes from its current thresholds and emits one result list per query across all its
    blocks. Once ``most_places`` result slots are buffered, further batches emit their results per block instead.
    """
    accumulators: dict[Hashable, _TopKAccumulator] = {}
    for block, batch_key, queries in block_pairs:
        max_k = int(queries["wanted"].to_numpy().max(initial=1))
        chunk_size = (
            _QUERIES_PER_BATCH
            if max_k == ALL_ENTRIES
            else min(_QUERIES_PER_BATCH, 1 + _RESULT_SLOTS_PER_BATCH // max_k)
        )
        for start in range(0, queries.num_rows, chunk_size):
            chunk = queries.slice(start, chunk_size)
            if max_k == ALL_ENTRIES:
                thresholds = chunk["bar"].to_numpy()
                for hits in block.candidates(chunk, thresholds):
                    yield hits.take(hits.scores >= thresholds[hits.rows]).as_batch(
                        chunk["query"]
                    )
                continue
            accumulator = accumulators.pop(
                (batch_key, start), None
            ) or _TopKAccumulator(chunk, block.decimals)
            for hits in block.candidates(chunk, accumulator.bars):
                accumulator.offer(hits)
            if (
                sum(acc.scores.size for acc in (accumulator, *accumulators.values()))
                <= most_places
            ):
                accumulators[batch_key, start] = accumulator
            else:
                yield accumulator.as_batch()
    yield from (accumulator.as_batch() for accumulator in accumulators.values())


def contenders(
    directions: np.ndarray,
    asking: np.ndarray,
    part: np.ndarray,
    bars: Callable[[np.ndarray], np.ndarray],
    wanted: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and entry row indices of pairs whose dot product may reach the query's threshold.

    ``asking`` selects rows of the query matrix ``directions``, ``part`` is the entry matrix, and ``bars`` returns the
    current thresholds. Rows must have a norm of at most 1. Products are computed in single precision with a margin for
    rounding error. A query with many candidates gets the best first, and the rest only if they reach its updated
    threshold.
    """
    tolerance = (part.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def get_relaxed_thresholds(rows: np.ndarray) -> np.ndarray:
        return np.clip(bars(rows) - tolerance, -2, 2).astype(np.float32)

    chunk_size = 1 + _SCORES_PER_BATCH // max(part.shape)
    for start in range(0, len(asking), chunk_size):
        rows, k = asking[start : start + chunk_size], wanted
        scores = directions[rows] @ part.T
        is_active = scores.max(axis=1) >= get_relaxed_thresholds(rows)
        rows, scores = rows[is_active], scores[is_active]
        while len(rows):
            is_selected = scores >= get_relaxed_thresholds(rows)[:, None]
            is_active = np.count_nonzero(is_selected, axis=1) > 2 * k
            scores = scores[is_active]
            if len(scores):
                is_selected[is_active] = is_top_k = (
                    scores >= np.partition(scores, -k, axis=1)[:, -k, None]
                )
                scores[is_top_k] = -np.inf
            positions, columns = np.divmod(np.flatnonzero(is_selected), len(part))
            if len(positions):
                yield rows[positions], columns
            rows, k = rows[is_active], 4 * k


class _TopKAccumulator:
    """The running top-k hits of a chunk of queries, and the score thresholds (``bars``) that new hits must reach."""

    def __init__(self, queries: pa.RecordBatch, decimals: int | None):
        self.names = queries["query"]
        self.decimals = decimals
        self.wanted = queries["wanted"].to_numpy()
        self.bars = queries["bar"].to_numpy().copy()
        self.scores = np.full((queries.num_rows, self.wanted.max(initial=1)), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def offer(self, hits: Hits) -> None:
        hits = hits.take(hits.scores >= self.bars[hits.rows])
        # Thousands of entries can tie with the k-th hit, so only ties with a smaller ID are sorted.
        kth_slot = hits.rows, self.wanted[hits.rows] - 1
        hits = hits.take(
            (hits.scores > self.scores[kth_slot]) | (hits.ids < self.ids[kth_slot])
        )
        merged = (
            self._of(np.unique(hits.rows)).plus(hits).best(self.wanted, self.decimals)
        )
        ranks = merged.ranks()
        self.ids[merged.rows, ranks - 1], self.scores[merged.rows, ranks - 1] = (
            merged.ids,
            merged.scores,
        )
        rows, _, scores = merged.take(ranks == self.wanted[merged.rows])
        self.bars[rows] = np.maximum(
            self.bars[rows], scores - tie_margin(np.abs(scores), self.decimals)
        )

    def as_batch(self) -> pa.RecordBatch:
        return self._of(np.arange(len(self.bars))).as_batch(self.names)

    def _of(self, rows: np.ndarray) -> Hits:
        scores = self.scores[rows]
        is_filled = scores > -np.inf
        return Hits(
            np.repeat(rows, is_filled.sum(axis=1)),
            self.ids[rows][is_filled],
            scores[is_filled],
        )
