"""Sharded search over an index that is too large to broadcast, without duplicating the queries or the index.

Both sides are shuffled once into serialized blocks, and the index blocks are written to shared storage. Each task
searches one *shard* of index blocks with one query block, carrying each query's score threshold from block to block.
It emits only one result list per query and shard.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators import tiles
from playlens.operators.standings import (
    ALL_ENTRIES,
    PLACES_BETWEEN_BLOCKS,
    Block,
    search_blocks,
)
from playlens.operators.tiles import BlockFactory, SearchLimits
from playlens.sources.scratch import materialize

BLOCKS_PER_SHARD = 8

# Each shard emits a result list per query. Past this limit shards grow instead; a task still loads one block at a time.
MAX_SHARDS = 4

# Hash partitioning fills query blocks unevenly, so each targets only this fraction of a task's result slots.
_TARGET_FILL_RATIO = 0.5


def block_count(n_rows: int, n_elements: int, limits: SearchLimits) -> int:
    """Return a block count that puts each block near the broadcast limit, but not below about ``block_rows`` rows."""
    return max(
        1,
        math.ceil(
            min(
                n_elements / max(1, limits.broadcast_elements),
                n_rows / limits.block_rows,
            )
        ),
    )


class ShardedIndex:
    """An index of ``(entry, vector)`` rows, materialized as ``n_blocks`` blocks grouped into shards."""

    def __init__(self, entries: DataFrame, n_blocks: int, limits: SearchLimits):
        self.limits = limits
        blocks = materialize(
            _serialize_blocks(entries.select("entry", "vector"), "entry", n_blocks)
        )
        self.blocks = blocks.coalesce(
            min(math.ceil(n_blocks / BLOCKS_PER_SHARD), MAX_SHARDS)
        )

    def search(self, queries: DataFrame, make_block: BlockFactory) -> DataFrame:
        """Search all entries for each query. ``queries`` is read twice, and ranks are local to a shard or block."""
        query_blocks = _serialize_blocks(
            queries.select(tiles.query_columns(queries)),
            "query",
            self._query_block_count(queries),
        )

        def iter_block_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[Block, Hashable, pa.RecordBatch]]:
            current_block_id = None
            for batch in batches:
                for entry_block_id, entry_payload, query_block_id, query_payload in zip(
                    *batch.columns
                ):
                    if entry_block_id.as_py() != current_block_id:
                        current_block_id = entry_block_id.as_py()
                        block = make_block(_deserialize_block(entry_payload).read_all())
                    for batch_index, query_batch in enumerate(
                        _deserialize_block(query_payload)
                    ):
                        yield block, (query_block_id.as_py(), batch_index), query_batch

        # With the index on the left, a task receives all its queries for one index block before moving to the next.
        pairs = self.blocks.crossJoin(query_blocks.hint("shuffle_replicate_nl"))
        return pairs.mapInArrow(
            lambda batches: search_blocks(iter_block_pairs(batches)),
            tiles.hit_schema(queries),
        )

    def _query_block_count(self, queries: DataFrame) -> int:
        """Return a block count high enough to use all cores and let a task buffer its results for a whole shard."""
        result_slots = F.nullif("wanted", F.lit(ALL_ENTRIES))
        n_queries, n_elements, n_slots = queries.agg(
            F.count("*"), F.sum(F.size("vector")), F.sum(result_slots)
        ).first()
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = block_count(n_queries, n_elements or 0, self.limits)
        n_blocks = min(
            cores * math.ceil(n_blocks / cores), 1 + n_queries // self.limits.block_rows
        )
        return max(
            n_blocks,
            math.ceil((n_slots or 0) / (_TARGET_FILL_RATIO * PLACES_BETWEEN_BLOCKS)),
        )


def _serialize_blocks(df: DataFrame, side: str, n_blocks: int) -> DataFrame:
    """Hash rows into blocks, returning one row and partition per block with its ID and compressed Arrow payload."""

    def serialize(block: pa.Table) -> pa.Table:
        content = block.drop_columns("block").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, content.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(content)
        return pa.table(
            {
                f"{side}_block": block["block"][:1],
                f"{side}_rows": [sink.getvalue().to_pybytes()],
            }
        )

    with_block_id = df.withColumn(
        "block", F.pmod(F.xxhash64(side, "vector"), F.lit(n_blocks)).cast("int")
    )
    by_block = with_block_id.repartitionById(n_blocks, "block").groupBy("block")
    return by_block.applyInArrow(serialize, f"{side}_block int, {side}_rows binary")


def _deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatchReader:
    return pa.ipc.open_stream(content.as_buffer())
