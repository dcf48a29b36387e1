"""Tests for pruning and ranking precision when searching a block of dense vectors."""

import numpy as np
import pyarrow as pa
import pytest

from playlens.operators import dense_blocks
from playlens.operators.dense_blocks import DenseBlock


def make_dense_block(vectors):
    return DenseBlock(
        pa.table(
            {"entry": [[i] for i in range(len(vectors))], "vector": vectors.tolist()}
        ),
        None,
    )


def make_query_batch(vectors, **extra_columns):
    n = len(vectors)
    return pa.record_batch(
        dict(
            query=range(n),
            vector=vectors.tolist(),
            wanted=[5] * n,
            bar=[-np.inf] * n,
            **extra_columns,
        )
    )


def search_entries(block, queries):
    return (
        pa.Table.from_batches(block.search(queries))["entry"]
        .to_numpy()
        .reshape(-1, 5)
        .tolist()
    )


def test_prunes_sub_blocks_by_direction_when_norms_are_equal(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40_000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    dot_product_counts = []
    original_contenders = dense_blocks.contenders

    def track_dot_products(directions, rows, sub_block, *args):
        dot_product_counts.append(len(rows) * len(sub_block))
        return original_contenders(directions, rows, sub_block, *args)

    monkeypatch.setattr(dense_blocks, "contenders", track_dot_products)
    expected = np.argsort(-vectors[:50] @ vectors.T)[:, :5].tolist()
    assert (
        search_entries(make_dense_block(vectors), make_query_batch(vectors[:50]))
        == expected
    )
    assert sum(dot_product_counts) < 0.5 * 50 * len(vectors)


@pytest.mark.parametrize("scale", [1e-40, 1, 1e35])
def test_ranking_is_exact_beyond_float32_precision_and_range(scale):
    rng = np.random.default_rng(3)
    vectors = scale * (1 + 1e-8 * rng.normal(size=(3000, 8)))
    queries = scale * rng.normal(size=(20, 8))
    queries[0] = 0
    expected = np.argsort(-queries @ vectors.T, kind="stable")[:, :5].tolist()
    assert (
        search_entries(make_dense_block(vectors), make_query_batch(queries)) == expected
    )
