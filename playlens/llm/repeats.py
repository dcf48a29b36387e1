"""Find the few duplicates among the very large number of keys extracted from a corpus.

Shuffling one row per key would move several times the size of the corpus. Tasks therefore bucket their records by key
and serialize each bucket's records as one binary payload, laid out in byte planes so the shuffle compresses it well.
The bucket count scales with corpus size, so a bucket always fits in a task. To keep payloads large, a task sends to at
most ``MAX_FANOUT`` addresses: records are first routed to a range of buckets and then partitioned further.

Duplicates within a task's own chunk are resolved map-side. The key's bucket receives only the representatives needed
for comparison with other tasks' records. Resolved records are partitioned by document, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.words import (
    bytes_to_texts,
    mix64,
    owners,
    concat_ranges,
    run_start_mask,
    slice_batches,
    texts_to_bytes,
)
from playlens.operators.sizing import shuffle_partition_count

TEXT_BYTES_PER_BUCKET = 4 * 2**20
RECORDS_PER_CHUNK = 2**19
MAX_FANOUT = 2**15

# Negative addresses mark records that are already resolved.
_PAYLOAD_SCHEMA = "address bigint, records binary"

_NUMPY_TYPES = {"tinyint": np.int8, "int": np.int32, "bigint": np.int64}

Records = dict[str, np.ndarray]
Extractor = Callable[[pa.RecordBatch], Records]
# Returns two masks: records known to belong in the output, and the subset not needed to resolve other records.
_FilterRule = Callable[[Records], tuple[np.ndarray, np.ndarray]]


def bucket_count(texts: DataFrame) -> int:
    """Return a bucket count sized for up to one record per word of the ``text`` column."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * shuffle_partition_count(texts), total_bytes // TEXT_BYTES_PER_BUCKET)


def find_duplicate_candidates(
    texts: DataFrame, extract: Extractor, fields: Mapping[str, str], buckets: int
) -> DataFrame:
    """Return ``(key, doc_id, *fields)`` for all records with a duplicate key, plus a few false positives.

    ``extract`` builds records from a batch of texts, with a 64-bit hash as ``key``. Returned keys are truncated to
    the bucket id plus 32 bits, so about one in ten thousand collides with another.
    """
    fields = {"key": "bigint", "doc_id": "bigint", **fields}
    return _shuffle_and_filter(texts, extract, fields, buckets, _duplicate_key_masks)


def find_later_duplicates(
    texts: DataFrame, extract: Extractor, fields: Mapping[str, str], buckets: int
) -> DataFrame:
    """Return ``(doc_id, *fields)`` for records whose fingerprint also occurs with a smaller ``doc_id``.

    ``extract`` returns the fingerprint as two 64-bit hashes, ``key`` and ``check``. Over 96 of its bits are compared.
    """
    fields = {"key": "bigint", "check": "bigint", "doc_id": "bigint", **fields}
    return _shuffle_and_filter(
        texts, extract, fields, buckets, _later_duplicate_masks
    ).drop("key", "check")


def _duplicate_key_masks(records: Records) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(records["key"])
    group_sizes = np.diff(
        np.flatnonzero(run_start_mask(records["key"][order])), append=len(order)
    )
    is_duplicate, is_resolved = np.empty((2, len(order)), bool)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    is_resolved[order] = concat_ranges(np.zeros_like(group_sizes), group_sizes) >= 2
    return is_duplicate, is_resolved


def _later_duplicate_masks(records: Records) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(records["key"] ^ records["check"])
    is_group_start = run_start_mask(records["key"][order], records["check"][order])
    doc_ids = records["doc_id"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return is_duplicate, is_duplicate


def _shuffle_and_filter(
    texts: DataFrame,
    extract: Extractor,
    fields: Mapping[str, str],
    buckets: int,
    rule: _FilterRule,
) -> DataFrame:
    dtypes = {
        name: np.dtype(_NUMPY_TYPES[sql_type]) for name, sql_type in fields.items()
    }
    n_stages = max(math.ceil(math.log(buckets, MAX_FANOUT)), 1)
    first_range_size, *later_range_sizes = (
        math.ceil(buckets ** (1 / n_stages)) ** level
        for level in reversed(range(n_stages))
    )

    def route_records(records: Records, range_size: int) -> pa.RecordBatch:
        address, (_, is_resolved) = (records["key"] >> 32) // range_size, rule(records)
        address[is_resolved] = (
            -1
            - mix64(records["doc_id"][is_resolved].view(np.uint64)).view(np.int64)
            % buckets
        )
        return _encode(records, address)

    def extract_and_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _iter_chunks(map(extract, slice_batches(batches)), dtypes):
            bucket = (records["key"] >> 32) % buckets
            yield route_records(
                records | {"key": (bucket << 32) | (records["key"] & 0xFFFFFFFF)},
                first_range_size,
            )

    def reroute_payloads(
        range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for payloads in batches:
            is_resolved = pc.less(payloads["address"], 0)
            yield payloads.filter(is_resolved)
            if is_resolved.false_count:
                yield route_records(
                    _decode(payloads["records"].filter(pc.invert(is_resolved)), dtypes),
                    range_size,
                )

    def decode_and_filter(payloads: pa.Table) -> pa.Table:
        records = _decode(payloads["records"], dtypes)
        selection = (
            slice(None) if payloads["address"][0].as_py() < 0 else rule(records)[0]
        )
        return pa.table({name: values[selection] for name, values in records.items()})

    payloads = texts.mapInArrow(extract_and_route, _PAYLOAD_SCHEMA)
    for range_size in later_range_sizes:
        # Sort deterministically so that a retried task resolves the same records.
        shuffled = payloads.hint("rebalance", "address").sortWithinPartitions(
            "address", "records"
        )
        payloads = shuffled.mapInArrow(
            partial(reroute_payloads, range_size), _PAYLOAD_SCHEMA
        )
    schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())
    return payloads.groupBy("address").applyInArrow(decode_and_filter, schema)


def _iter_chunks(
    parts: Iterable[Records], dtypes: Mapping[str, np.dtype]
) -> Iterator[Records]:
    def concat_records(buffer: list[Records]) -> Records:
        return {
            name: np.concatenate([part[name] for part in buffer]) for name in dtypes
        }

    buffer, n_records = [], 0
    for part in parts:
        buffer.append(
            {name: part[name].astype(dtype) for name, dtype in dtypes.items()}
        )
        n_records += len(part["key"])
        if n_records >= RECORDS_PER_CHUNK:
            yield concat_records(buffer)
            buffer, n_records = [], 0
    if n_records:
        yield concat_records(buffer)


def _encode(records: Records, address: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(address, kind="stable")
    bounds = np.append(np.flatnonzero(run_start_mask(address[order])), len(order))
    planes = _byte_planes(values[order] for values in records.values())
    data = np.empty(len(order) * len(planes), np.uint8)
    for plane, positions in zip(planes, _plane_positions(bounds, len(planes))):
        data[positions] = plane
    return pa.record_batch(
        {
            "address": address[order[bounds[:-1]]],
            "records": bytes_to_texts(data, bounds * len(planes)),
        }
    )


def _decode(
    payloads: pa.Array | pa.ChunkedArray, dtypes: Mapping[str, np.dtype]
) -> Records:
    data, offsets = texts_to_bytes(payloads)
    record_size = sum(dtype.itemsize for dtype in dtypes.values())
    records = {
        name: np.empty(len(data) // record_size, dtype)
        for name, dtype in dtypes.items()
    }
    for plane, positions in zip(
        _byte_planes(records.values()),
        _plane_positions(offsets // record_size, record_size),
    ):
        plane[:] = data[positions]
    return records


def _byte_planes(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return views of each column's byte planes, where plane ``i`` holds byte ``i`` of every value."""
    return [
        plane
        for values in columns
        for plane in values.view(np.uint8).reshape(len(values), -1).T
    ]


def _plane_positions(bounds: np.ndarray, record_size: int) -> Iterator[np.ndarray]:
    """Yield each plane's byte positions within the concatenated payloads delimited by ``bounds``."""
    sizes = np.diff(bounds)
    base_positions = concat_ranges(bounds[:-1] * record_size, sizes)
    strides = sizes[owners(sizes)]
    return (base_positions + plane * strides for plane in range(record_size))
