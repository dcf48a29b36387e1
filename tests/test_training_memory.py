"""Test peak memory usage per task for one training step."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playlens.operators.factor_blocks import (
    RoutingTable,
    gram_matrix,
    pack_messages,
    solve_block,
)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pack_messages_holds_one_copy_of_outgoing_vectors():
    vectors = np.ones((10_000, 15), np.float32)
    routes = RoutingTable(
        sent_counts=np.full(20, 10_000), sent_keys=np.tile(np.arange(10_000), 20)
    )
    pack_messages(0, RoutingTable(), vectors, np.eye(15), 20)
    messages, peak_bytes = measure_peak_memory(
        lambda: pack_messages(0, routes, vectors, np.eye(15), 20)
    )
    assert peak_bytes < 1.5 * messages.nbytes


def test_solve_block_copies_incoming_vectors_once_for_high_degree_key():
    vectors = np.random.default_rng(0).normal(size=(20, 10_000, 15)).astype(np.float32)
    out_routes = RoutingTable(
        sent_counts=np.array([10_000]), sent_keys=np.arange(10_000)
    )
    messages = pa.concat_tables(
        pack_messages(i, out_routes, block, gram_matrix(block), 1)
        for i, block in enumerate(vectors)
    )
    in_routes = RoutingTable(
        degrees=np.array([200_000]), received_rows=np.arange(200_000)
    )
    (factors, degrees), peak_bytes = measure_peak_memory(
        lambda: solve_block(in_routes, messages["parcel"], 10, 0.3)
    )
    neighbours = vectors.reshape(-1, 15).astype(np.float64)
    expected = np.linalg.solve(
        11 * gram_matrix(neighbours) + 0.3 * 200_000 * np.eye(15),
        11 * neighbours.sum(axis=0),
    )
    assert factors[0] == pytest.approx(expected, rel=1e-5)
    assert degrees.tolist() == [200_000]
    assert peak_bytes < 2 * vectors.nbytes
