"""Tests for approximate search over sparse vectors that exceed the broadcast limit."""

import numpy as np

from playlens.operators import sparse_search
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize
from tests.measures import track_shuffled_rows
from tests.support import records
from tests.test_search import make_sparse_tables
from tests.test_sparse_at_scale import make_vectors_with_common_terms


def test_increasing_search_depth_does_not_reshuffle_entries(spark, monkeypatch):
    monkeypatch.setattr(sparse_search, "FIRST_STRETCH", 4)
    vectors = make_vectors_with_common_terms(600)
    shuffle_counts = track_shuffled_rows(monkeypatch, "vector")
    queries_df, entries_df = make_sparse_tables(spark, vectors)
    queries_df = queries_df.filter("query < 40")
    result_df = sparse_search.approximate_most_similar(
        queries_df, entries_df, 5, 0.95, limits=SearchLimits(0, 300)
    )
    kth_scores = np.sort(vectors @ vectors.T)[:, -5]
    assert (
        sum(
            hit["score"] >= kth_scores[hit["query"]] - 1e-6
            for hit in records(materialize(result_df))
        )
        >= 0.95 * 5 * 40
    )
    assert sum(shuffle_counts) <= 3 * 600
