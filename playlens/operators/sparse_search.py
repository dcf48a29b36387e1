"""Cosine similarity search over sparse unit vectors.

A vector is an array of ``(term, weight)`` structs. Joining on terms would emit every pair that shares a common term.
Instead, the index is broadcast if it fits the size limit and sharded otherwise (see ``shelves``). Either way, each task
searches it block by block, prunes with the bound described in ``sparse_blocks``, and emits only hits.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators import tiles
from playlens.operators.blocks import tie_margin
from playlens.operators.shelves import ShardedIndex, block_count
from playlens.operators.sparse_blocks import SparseBlock
from playlens.operators.standings import ALL_ENTRIES
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize

# Scores are compared at this many decimals so that summation order does not affect ties.
DECIMALS = 9

# Default score threshold for queries that do not set one.
_MIN_POSITIVE_SCORE = sys.float_info.min

# Initial scan depth of the approximate search (postings per term and block), and its growth factor per iteration.
FIRST_STRETCH = 256
_SCAN_DEPTH_GROWTH = 4


def most_similar(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    *,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the top ``k`` ``(entry, vector)`` matches per ``(query, vector)`` as ``(query, rank, entry, score)``.

    Only positive scores are included. Ties are broken by the smaller numeric entry ID.
    """
    return _SparseIndex(entries, limits, k).best(
        _prepare_queries(queries, k, _MIN_POSITIVE_SCORE)
    )


def challengers(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    *,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Like ``most_similar``, but use each query's ``score``, if not null, as an inclusive threshold.

    Passing the lowest score of each stored top-k list finds the lists that new entries qualify for.
    """
    threshold = F.greatest(
        F.col("score") - tie_margin(1, DECIMALS), F.lit(_MIN_POSITIVE_SCORE)
    )
    return _SparseIndex(entries, limits, k).best(
        _prepare_queries(queries, k, threshold)
    )


def approximate_most_similar(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    recall: float,
    *,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Like ``most_similar``, but scan only the most promising postings of each term in each block.

    The scan depth grows until a sample of the queries reaches ``recall``, and is then used for all queries. Returned
    scores are always exact.
    """
    index = _SparseIndex(entries, limits, k)
    prepared_queries = _prepare_queries(queries, k, _MIN_POSITIVE_SCORE)
    sample = tiles.sample_recall_queries(prepared_queries)
    exact_hits = index.best(sample)
    scan_depth = FIRST_STRETCH
    # Stop once the scan depth covers every entry, since the search is then exact.
    while (
        scan_depth < index.n_entries
        and tiles.measure_recall(index.best(sample, scan_depth), exact_hits, DECIMALS)
        < recall
    ):
        scan_depth *= _SCAN_DEPTH_GROWTH
    return index.best(prepared_queries, scan_depth)


def find_similar_pairs(
    queries: DataFrame,
    entries: DataFrame,
    threshold: float,
    *,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return every ``(query, entry, score)`` with ``entry < query`` and a score of at least ``threshold``.

    The threshold must be positive. The result may contain duplicates.
    """
    if threshold <= 0:
        raise ValueError("The threshold must be above 0, or every pair would reach it")
    search_threshold = max(threshold - tie_margin(1, DECIMALS), _MIN_POSITIVE_SCORE)
    hits = _SparseIndex(entries, limits).hits(
        _prepare_queries(queries, ALL_ENTRIES, search_threshold).withColumn(
            "below", F.col("query")
        )
    )
    return hits.filter(F.round("score", DECIMALS) >= threshold).drop("rank")


class _SparseIndex:
    """A broadcast or sharded index for top-``k`` search, or for threshold search when ``k`` is None."""

    def __init__(self, entries: DataFrame, limits: SearchLimits, k: int | None = None):
        self.k, (self.n_entries, n_elements) = k, tiles.index_size(entries)
        entries = entries.select("entry", _compact_vector())
        if k is not None:
            entries = tiles.limit_duplicate_vectors(entries, k).drop("hash")
        if n_elements <= limits.broadcast_elements:
            self.entries = entries.toArrow()
        else:
            self.entries = ShardedIndex(
                entries, block_count(self.n_entries, n_elements, limits), limits
            )

    def hits(self, queries: DataFrame, stretch: int | None = None) -> DataFrame:
        make_block = partial(SparseBlock, decimals=DECIMALS, stretch=stretch)
        if isinstance(self.entries, ShardedIndex):
            return self.entries.search(queries, make_block)
        return tiles.search_broadcast(queries, self.entries, make_block)

    def best(self, queries: DataFrame, stretch: int | None = None) -> DataFrame:
        """Return the ranked hits, materialized to avoid recomputation and bad size estimates downstream."""
        hits = self.hits(queries, stretch)
        return materialize(
            tiles.top_k_hits(hits, self.k, DECIMALS)
            if isinstance(self.entries, ShardedIndex)
            else hits
        )


def _prepare_queries(queries: DataFrame, wanted: int, bar: float | Column) -> DataFrame:
    return queries.select(
        "query",
        _compact_vector(),
        F.lit(wanted).alias("wanted"),
        F.lit(bar).alias("bar"),
    )


def _compact_vector() -> Column:
    return F.arrays_zip(
        F.col("vector.term").alias("term"), F.col("vector.weight").alias("weight")
    ).alias("vector")
