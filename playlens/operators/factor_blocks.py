"""Per-task computation for one user or item block in an alternating least squares (ALS) step.

A block receives one message from every block on the other side, solves for its own keys, and sends one message back
to each. Sender and receiver both sort their keys, so messages carry no ids.

A key's vector depends on its partners (the keys it is paired with) only through their *moments*: the summed outer
products of their vectors with a 1 appended, which also contain the vectors' sum and count. The moments of a hot key
are pre-aggregated in its partners' blocks, so no single task processes all of its pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of vectors multiplied per batch, sized to fit in the CPU cache.
_VECTORS_PER_BATCH = 2**13

_EMPTY_INDICES = np.empty(0, np.int32)


class RoutingTable(NamedTuple):
    """A block's routing table, which refers to its keys by zero-based local index.

    ``degrees`` holds each key's partner count, and ``received_rows`` indexes the partners' vectors in the concatenated
    incoming messages. A hot key has degree 0 and is assigned received moments by ``moment_owners`` instead. Each
    destination block is sent ``sent_counts`` vectors, selected by ``sent_keys``, and ``sum_counts`` moments, each
    aggregated over ``sum_degrees`` of the ``summed_keys``.
    """

    degrees: np.ndarray = _EMPTY_INDICES
    received_rows: np.ndarray = _EMPTY_INDICES
    moment_owners: np.ndarray = _EMPTY_INDICES
    sent_counts: np.ndarray = _EMPTY_INDICES
    sent_keys: np.ndarray = _EMPTY_INDICES
    sum_counts: np.ndarray = _EMPTY_INDICES
    sum_degrees: np.ndarray = _EMPTY_INDICES
    summed_keys: np.ndarray = _EMPTY_INDICES

    def packed(self) -> bytes:
        """Serialize the routing table to a single binary value."""
        return pickle.dumps([column.astype(np.int32) for column in self])

    @classmethod
    def unpacked(cls, payload: bytes) -> RoutingTable:
        """Deserialize a routing table produced by ``packed``."""
        return cls(*pickle.loads(payload))


def plan_routes(pairs: pa.Table, n_blocks: int) -> tuple[pa.Array, RoutingTable]:
    """Build a block's sorted keys and routing table from ``(key, is_hot, partner, partner_block, partner_is_hot)``.

    For a hot key, a null partner represents all of its non-hot partners in one block. Duplicate rows count once.
    """
    keys, partners = (
        pc.unique(pairs[name]).drop_null().sort() for name in ("key", "partner")
    )
    block = pairs["partner_block"].to_numpy()
    key = pc.index_in(pairs["key"], keys).to_numpy()
    partner = pc.coalesce(
        pc.index_in(pairs["partner"], partners), len(partners) + block
    ).to_numpy()
    n_keys = np.int64(len(keys))
    n_partners = np.int64(len(partners) + n_blocks)
    pa.default_memory_pool().release_unused()

    unique_rows = np.unique(key * n_partners + partner, return_index=True)[1]
    key = key[unique_rows]
    partner = partner[unique_rows]
    block = block[unique_rows]
    is_hot, partner_is_hot = (
        pairs[name].to_numpy()[unique_rows] for name in ("is_hot", "partner_is_hot")
    )
    key_by_block = block * n_keys + key
    partner_by_block = block * n_partners + partner
    del unique_rows, partners, partner, block

    dest_blocks, sent_keys = np.divmod(np.unique(key_by_block[~partner_is_hot]), n_keys)
    hot_partners, sum_degrees = np.unique(
        partner_by_block[partner_is_hot], return_counts=True
    )
    return keys, RoutingTable(
        degrees=np.bincount(key[~is_hot], minlength=n_keys),
        received_rows=np.unique(partner_by_block[~is_hot], return_inverse=True)[1],
        moment_owners=np.unique(key_by_block[is_hot]) % n_keys,
        sent_counts=np.bincount(dest_blocks),
        sent_keys=sent_keys,
        sum_counts=np.bincount(hot_partners // n_partners),
        sum_degrees=sum_degrees,
        summed_keys=key[partner_is_hot][
            np.argsort(partner_by_block[partner_is_hot], kind="stable")
        ],
    )


def pack_messages(
    sender: int,
    routes: RoutingTable,
    vectors: np.ndarray,
    gram: np.ndarray,
    n_blocks: int,
) -> pa.Table:
    """Build a ``(block, parcel)`` message per block on the other side. ``gram`` is the sender's partial Gram matrix."""

    def split_by_block(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        return np.split(
            values, np.cumsum(np.pad(counts, (0, n_blocks - len(counts))))[:-1]
        )

    partial_moments = np.zeros((len(routes.sum_degrees), len(gram) + 1, len(gram) + 1))
    for indices, moments in _iter_moments(
        vectors, routes.summed_keys, routes.sum_degrees
    ):
        partial_moments[indices] = moments
    payloads = zip(
        split_by_block(routes.sent_keys, routes.sent_counts),
        split_by_block(partial_moments, routes.sum_counts),
    )
    data, offsets = bytearray(), [0]
    for keys, moments in payloads:
        data += pickle.dumps((sender, gram, vectors[keys], moments))
        offsets.append(len(data))
    buffers = [None, pa.py_buffer(np.array(offsets, np.int32)), pa.py_buffer(data)]
    messages = pa.Array.from_buffers(pa.binary(), n_blocks, buffers)
    return pa.table({"block": np.arange(n_blocks, dtype=np.int32), "parcel": messages})


def solve_block(
    routes: RoutingTable,
    messages: pa.ChunkedArray,
    confidence: float,
    regularization: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares vector and the partner count for each key in a block."""
    gram, received, partial_moments = _unpack_messages(messages)
    hot_keys, owner_indices = np.unique(routes.moment_owners, return_inverse=True)
    hot_moments = np.zeros((len(hot_keys), *partial_moments.shape[1:]))
    np.add.at(hot_moments, owner_indices, partial_moments)
    non_hot_moments = _iter_moments(received, routes.received_rows, routes.degrees)

    vectors = np.zeros((len(routes.degrees), len(gram)), np.float32)
    n_partners = routes.degrees.astype(np.int64)
    for indices, moments in chain(non_hot_moments, [(hot_keys, hot_moments)]):
        system = (
            gram
            + confidence * moments[:, :-1, :-1]
            + regularization * moments[:, -1:, -1:] * np.eye(len(gram))
        )
        vectors[indices] = np.linalg.solve(
            system, (1 + confidence) * moments[:, :-1, -1:]
        )[:, :, 0]
        n_partners[indices] = moments[:, -1, -1]
    return vectors, n_partners


def gram_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of all rows, in double precision."""
    vectors_f64 = vectors.astype(np.float64)
    return vectors_f64.T @ vectors_f64


def _unpack_messages(
    messages: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Gram matrix, and all vectors and moments ordered by sender.

    Messages are deserialized one at a time. A first pass counts the vectors, so they can be copied directly into a
    preallocated result.
    """

    def read_summary(message: pa.BinaryScalar) -> tuple:
        sender, gram, vectors, moments = pickle.loads(message.as_buffer())
        return sender, gram, len(vectors), moments

    senders, grams, counts, moments = zip(*map(read_summary, messages))
    order = np.argsort(senders).tolist()
    received = np.empty((sum(counts), len(grams[0])), np.float32)
    offset = 0
    for i in order:
        received[offset : offset + counts[i]] = pickle.loads(messages[i].as_buffer())[2]
        offset += counts[i]
    return (
        sum(grams[i] for i in order),
        received,
        np.concatenate([moments[i] for i in order]),
    )


def _iter_moments(
    vectors: np.ndarray, rows: np.ndarray, degrees: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of group indices and moments, for consecutive groups of ``rows`` with sizes ``degrees``.

    Groups of similar size are zero-padded to the same width and processed in one batched matrix multiplication.
    Very large groups are processed in chunks.
    """
    if not len(rows):
        return
    starts = np.cumsum(degrees) - degrees
    groups = np.flatnonzero(degrees)
    widths = 2 ** np.ceil(np.log2(degrees[groups])).astype(np.int64)

    def compute_chunk_moments(batch: np.ndarray, positions: np.ndarray) -> np.ndarray:
        stack = np.ones((len(batch), len(positions), vectors.shape[1] + 1))
        stack[:, :, :-1] = vectors[
            rows.take(starts[batch, None] + positions, mode="clip")
        ]
        stack[positions >= degrees[batch, None]] = 0
        return np.ascontiguousarray(stack.mT) @ stack

    for width in np.unique(widths):
        same_width_groups = groups[widths == width]
        batch_size = max(1, _VECTORS_PER_BATCH // max(width, vectors.shape[1] + 1))
        for batch in np.split(
            same_width_groups, range(batch_size, len(same_width_groups), batch_size)
        ):
            chunks = np.split(
                np.arange(width), range(_VECTORS_PER_BATCH, width, _VECTORS_PER_BATCH)
            )
            yield batch, reduce(
                np.add,
                (compute_chunk_moments(batch, positions) for positions in chunks),
            )
