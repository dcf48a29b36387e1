"""Store a corpus as compressed token ids, ordered by ``doc_id``, with random access to individual documents.

    manifest.json   the id width, the totals, and the SHA-256 of the dictionary and tokenizer; written last
    dictionary      compression dictionary trained on a bounded sample of the serialized documents
    index/          Parquet rows of (doc_id, start, n_tokens, shard, offset, n_bytes)
    shard-*.zst     one frame per document; see ``token_frames``

Each task attempt writes to a unique shard name, and only shards referenced by the index are read. A failed or
retried task therefore cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.rows import text_or_empty
from playlens.llm.token_frames import (
    FrameCodec,
    open_shard,
    serialize_documents,
    train_dictionary,
)
from playlens.llm.token_ids import Encoder
from playlens.llm.tokens import MAX_TOKENIZER_BYTES
from playlens.llm.words import run_start_mask, slices
from playlens.operators.joins import lookup_join
from playlens.operators.sizing import max_partition_bytes
from playlens.sources import files
from playlens.sources.scratch import materialize, short_lived

# Maximum number and size of documents used to train the dictionary. Longer documents gain little from it.
SAMPLE_DOCUMENTS = 2048
SAMPLE_DOCUMENT_BYTES = 8192

# Approximate chunk sizes for encoding texts and reading frames.
_TEXT_SLICE_BYTES = 4 * 2**20
_READ_BYTES = 2**20

_LOCATION_SCHEMA = "doc_id bigint, range int, start bigint, n_tokens bigint, shard string, offset bigint, n_bytes bigint"


class Manifest(NamedTuple):
    """Metadata required to read a token store."""

    id_bytes: int
    end_id: int | None
    n_documents: int
    n_tokens: int
    dictionary_sha256: str
    tokenizer_sha256: str


class TokenStore:
    """Reader for a token store. Raises on open if the store is incomplete or its dictionary fails the checksum."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        self.manifest = Manifest(
            **json.loads(files.read_bytes(spark, files.join(folder, "manifest.json")))
        )
        self.dictionary = files.read_bytes(spark, files.join(folder, "dictionary"))
        if _sha256(self.dictionary) != self.manifest.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {folder} is not the one that its shards were written with"
            )
        self.index = spark.read.parquet(files.join(folder, "index"))

    def read(
        self, doc_ids: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for all documents, or only those whose ``doc_id`` is in ``doc_ids``.

        ``start`` is the global token offset. The ids are an array, or little-endian unsigned 32-bit integers if
        ``as_bytes`` is set. Only the requested frames are read, and the task count scales with their size.
        """
        locations = self.index
        folder = self.folder
        dictionary = self.dictionary
        id_bytes = self.manifest.id_bytes
        n_tokens = self.manifest.n_tokens
        if doc_ids is not None:
            locations = materialize(
                lookup_join(
                    locations,
                    doc_ids.select("doc_id").distinct(),
                    "doc_id",
                    "left_semi",
                )
            )
            n_tokens = locations.agg(F.sum("n_tokens")).first()[0] or 0

        def decode_frames(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = FrameCodec(dictionary)
            for index_rows in _group_adjacent_frames(batches):
                offsets, sizes = (
                    index_rows["offset"].to_pylist(),
                    index_rows["n_bytes"].to_pylist(),
                )
                with open_shard(f"{folder}/{index_rows['shard'][0]}") as shard:
                    frames = pa.BufferReader(shard.read_at(sum(sizes), offsets[0]))
                ids_per_doc = [
                    codec.read(frames, offset - offsets[0], size, id_bytes)
                    for offset, size in zip(offsets, sizes)
                ]
                ids_column = [
                    ids.astype("<u4").tobytes() if as_bytes else ids.astype(np.int64)
                    for ids in ids_per_doc
                ]
                yield index_rows.select(["doc_id", "start"]).append_column(
                    "ids", pa.array(ids_column)
                )

        # The index is far smaller than the shards, so partition it by the size of the data it points to.
        n_tasks = _estimate_task_count(self.index.sparkSession, n_tokens * id_bytes)
        partitioned_index = locations.repartition(
            n_tasks, "shard", F.floor(F.col("offset") / _READ_BYTES)
        )
        schema = f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
        return partitioned_index.sortWithinPartitions("shard", "offset").mapInArrow(
            decode_frames, schema
        )


@short_lived()
def write_token_store(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None
) -> TokenStore:
    """Tokenize each ``text`` in full with a ``tokenizers`` file and write a token store to a new ``folder``.

    The only special token added is ``end_id``, after each document; a null or empty text contains just that token.
    Rows are not deduplicated: those sharing a ``doc_id`` are stored consecutively in a deterministic order, and null
    ids sort last. Invalid UTF-8 is replaced with U+FFFD, other columns are ignored, and empty input produces an empty
    store.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already; a token store needs a new folder"
        )
    definition = files.read_bytes(spark, tokenizer_path, MAX_TOKENIZER_BYTES)
    id_bytes = 2 if max(Encoder(definition).largest_id(), end_id or 0) < 2**16 else 4
    serializer = _Serializer(
        spark.sparkContext.broadcast({"definition": definition}), end_id, id_bytes
    )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    is_short = F.octet_length("text").between(1, SAMPLE_DOCUMENT_BYTES)
    n_documents, n_short, n_bytes = texts.agg(
        F.count("*"), F.count_if(is_short), F.sum(F.octet_length("text"))
    ).first()
    dictionary = train_dictionary(
        _sample_documents(texts.filter(is_short), n_short, serializer)
    )
    files.create(spark, files.join(folder, "dictionary"), dictionary)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    # Salt with the input partition id so heavily duplicated rows span several shards. Their order does not matter.
    salted = texts.withColumn("read_by", F.spark_partition_id())
    sorted_texts = salted.repartitionByRange(
        _estimate_task_count(spark, n_bytes or 0), *sort_keys, "read_by"
    ).sortWithinPartitions(*sort_keys)
    locations = sorted_texts.mapInArrow(
        partial(_write_shard, folder, serializer, dictionary), _LOCATION_SCHEMA
    )
    n_tokens = _write_index(materialize(locations), folder)
    manifest = Manifest(
        id_bytes,
        end_id,
        n_documents,
        n_tokens,
        _sha256(dictionary),
        _sha256(definition),
    )
    files.create(
        spark,
        files.join(folder, "manifest.json"),
        json.dumps(manifest._asdict(), indent=2).encode(),
    )
    return TokenStore(spark, folder)


class _Serializer(NamedTuple):
    """Tokenizes and serializes documents. Caches the encoder in the broadcast value, which workers reuse across tasks."""

    tokenizer: Broadcast
    end_id: int | None
    id_bytes: int

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        """Yield the ``doc_id`` values and serialized token ids for each slice of documents."""
        worker_cache = self.tokenizer.value
        for batch in batches:
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(worker_cache["definition"])
            for row_slice in slices(batch["text"], _TEXT_SLICE_BYTES):
                ids, end_offsets = worker_cache["encoder"].encode(
                    batch["text"][row_slice]
                )
                yield batch["doc_id"][row_slice], serialize_documents(
                    ids, end_offsets, self.end_id, self.id_bytes
                )


def _sample_documents(
    texts: DataFrame, n_texts: int, serializer: _Serializer
) -> list[bytes]:
    """Return a deterministic, hash-ordered sample of serialized documents. Pre-filters so only candidates are shuffled."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"content": payloads})
            for _, payloads in serializer.documents(batches)
        )

    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled = (
        texts.filter(sample_key * n_texts <= 1.25 * SAMPLE_DOCUMENTS)
        .orderBy(sample_key)
        .limit(SAMPLE_DOCUMENTS)
    )
    return (
        sampled.mapInArrow(serialize, "content binary").toArrow()["content"].to_pylist()
    )


def _write_shard(
    folder: str,
    serializer: _Serializer,
    dictionary: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as one shard and yield each document's location. ``start`` is partition-relative."""
    chunks = serializer.documents(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    task_context = TaskContext.get()
    codec = FrameCodec(dictionary)
    shard_name = (
        f"shard-{task_context.partitionId():07d}-{task_context.taskAttemptId()}.zst"
    )
    start = 0
    with open_shard(f"{folder}/{shard_name}", writing=True) as shard:
        for doc_ids, payloads in itertools.chain([first_chunk], chunks):
            offset, n_tokens = (
                shard.tell(),
                np.array(list(map(len, payloads))) // serializer.id_bytes,
            )
            n_bytes = np.array(
                [shard.write(codec.pack(payload)) for payload in payloads]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "range": np.full(
                        len(payloads), task_context.partitionId(), np.int32
                    ),
                    "start": start + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                    "shard": pa.repeat(shard_name, len(payloads)),
                    "offset": offset + np.cumsum(n_bytes) - n_bytes,
                    "n_bytes": n_bytes,
                }
            )
            start += n_tokens.sum()


def _write_index(locations: DataFrame, folder: str) -> int:
    """Write the index with ``start`` converted to a global token offset, and return the total token count.

    Collects one row per range partition, which is comparable to the per-task state the driver already holds.
    """
    range_totals = (
        locations.groupBy("range")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("range")
    )
    n_tokens = range_totals["n_tokens"].to_numpy()
    range_offsets = pa.table(
        {"range": range_totals["range"], "earlier": np.cumsum(n_tokens) - n_tokens}
    )
    index = locations.join(
        F.broadcast(locations.sparkSession.createDataFrame(range_offsets)), "range"
    )
    index = index.withColumn("start", F.col("earlier") + F.col("start")).drop(
        "range", "earlier"
    )
    index.sortWithinPartitions("shard", "offset").write.parquet(
        files.join(folder, "index")
    )
    return int(n_tokens.sum())


def _group_adjacent_frames(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group sorted index rows into runs of contiguous frames that can each be fetched with one bounded read."""
    for batch in batches:
        offsets = batch["offset"].to_numpy()
        n_bytes = batch["n_bytes"].to_numpy()
        skipped_bytes = offsets - (np.cumsum(n_bytes) - n_bytes)
        is_run_start = run_start_mask(
            batch["shard"].dictionary_encode().indices.to_numpy(),
            skipped_bytes,
            offsets // _READ_BYTES,
        )
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(is_run_start), len(batch)]
        ):
            yield batch[start:stop]


def _estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return one task per input split of ``n_bytes``, or more to use idle cores as long as each gets at least 1 MiB."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_bytes // 2**20)
    return max(1, math.ceil(n_bytes / max_partition_bytes(spark)), usable_cores)


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
