"""Tests for routing queries to an index that is too large to broadcast."""

from functools import partial

from playlens.operators import shelves
from playlens.operators.sparse_blocks import SparseBlock
from playlens.operators.tiles import SearchLimits
from tests.measures import track_shuffled_rows
from tests.support import assert_same_rows
from tests.test_search import best, make_sparse_tables
from tests.test_sparse_at_scale import make_vectors_with_common_terms


def test_results_over_task_limit_are_split_across_tasks_without_materializing_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(shelves, "PLACES_BETWEEN_BLOCKS", 500, raising=False)
    vectors = make_vectors_with_common_terms(200)
    queries, entries = make_sparse_tables(spark, vectors)
    index = shelves.ShardedIndex(entries, 2, SearchLimits())
    shuffled_rows = track_shuffled_rows(monkeypatch, "vector")
    hits = index.search(
        queries.selectExpr("*", "5 AS wanted", "1e-9 AS bar"),
        partial(SparseBlock, decimals=9),
    )
    assert_same_rows(hits, best(vectors @ vectors.T, range(200), 5))
    assert hits.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).max() <= 500
    assert not shuffled_rows
