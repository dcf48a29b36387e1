"""Tests for sparse search on inputs that exceed the broadcast limit."""

import numpy as np

from playlens.operators.sparse_search import most_similar
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize
from tests.measures import track_shuffled_rows
from tests.support import assert_same_rows
from tests.test_search import best, make_sparse_tables


def make_vectors_with_common_terms(n_vectors):
    rng = np.random.default_rng(9)
    weights = (rng.random((n_vectors, 60)) < 1 / np.arange(1, 61) ** 0.6) * rng.uniform(
        1, 3, (n_vectors, 60)
    )
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def test_shuffles_at_most_three_rows_per_vector_regardless_of_term_and_block_count(
    spark, monkeypatch
):
    vectors = make_vectors_with_common_terms(900)
    shuffle_counts = track_shuffled_rows(monkeypatch, "vector")
    actual = materialize(
        most_similar(*make_sparse_tables(spark, vectors), 5, limits=SearchLimits(0, 90))
    )
    assert_same_rows(actual, best(vectors @ vectors.T, range(900), 5))
    assert sum(shuffle_counts) <= 3 * 900
