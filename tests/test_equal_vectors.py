"""Tests for top-k ties. Games with the same labels have identical vectors, so thousands can tie for a rank."""

import numpy as np

from tests.test_dense_blocks import make_query_batch, make_dense_block, search_entries


def test_duplicate_vector_candidates_are_bounded_after_exclusions():
    block = make_dense_block(np.ones((5000, 4)))
    queries = make_query_batch(
        np.array([[1.0] * 4, [2.0] * 4, [0.0] * 4]),
        excluded=[[0, 2, 4000, 9999], None, [1]],
    )
    assert search_entries(block, queries) == [
        [1, 3, 4, 5, 6],
        [0, 1, 2, 3, 4],
        [0, 2, 3, 4, 5],
    ]
    assert sum(
        len(hits.rows) for hits in block.candidates(queries, np.full(3, -np.inf))
    ) <= 3 * (5 + 1)
