"""Tests for grouping dense index entries that have duplicate vectors."""

import numpy as np

from playlens.operators.dense_search import top_dot_products
from tests.measures import track_shuffled_rows
from tests.support import assert_same_rows
from tests.test_search import best, make_dense_table


def test_deduplication_shuffles_each_vector_at_most_twice(spark, monkeypatch):
    vectors = (
        np.random.default_rng(11)
        .normal(size=(100, 8))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[90:], vectors[80:82] = vectors[0], vectors[1]
    tables = [
        make_dense_table(spark, name, range(100), vectors)
        for name in ("query", "entry")
    ]
    shuffle_counts = track_shuffled_rows(monkeypatch, "vector")
    assert_same_rows(
        top_dot_products(*tables, 5, decimals=9),
        best(vectors @ vectors.T, range(100), 5),
    )
    assert sum(shuffle_counts) <= 2 * 100
