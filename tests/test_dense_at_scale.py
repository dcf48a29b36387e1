"""Tests for dense vector search when the index exceeds the broadcast limit and score bounds prune nothing."""

import numpy as np
import pytest

from playlens.operators.dense_search import top_dot_products
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize
from tests.measures import track_shuffled_rows
from tests.support import assert_same_rows
from tests.test_search import best, make_dense_table


# With many blocks, a query first probes up to 16 tiles on its own axis, and each probe also replicates about one entry.
@pytest.mark.parametrize(
    "broadcast_rows, most_copies",
    [(200, 10), (8, 10 + 2 * 16)],
    ids=["few_blocks", "many_blocks"],
)
def test_uniformly_distributed_vectors_are_not_replicated_to_every_tile(
    spark, monkeypatch, broadcast_rows, most_copies
):
    vectors = np.random.default_rng(10).normal(size=(600, 32))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(np.float64)
    )
    tables = [
        make_dense_table(spark, name, range(600), vectors)
        for name in ("query", "entry")
    ]
    self_pairs_df = spark.range(600).selectExpr("id AS query", "id AS entry")
    shuffle_counts = track_shuffled_rows(monkeypatch, "vector")
    result_df = materialize(
        top_dot_products(
            *tables,
            5,
            exclude=self_pairs_df,
            limits=SearchLimits(32 * broadcast_rows, 8)
        )
    )
    assert_same_rows(
        result_df,
        best(
            vectors @ vectors.T,
            range(600),
            5,
            lambda query, entry, score: query != entry,
        ),
    )
    assert sum(shuffle_counts) <= most_copies * 600
