"""Find each item's top co-occurring items, ranked by the number of groups they share.

Exploding a group of n items into pairs would produce n squared rows. Instead, items are hashed into blocks, each
group becomes one list per block, and a task streams over the lists of two blocks to count the pairs between them.
The task emits only each item's top-k partners. The number of blocks scales with the number of pairs rather than
items, and a task stores counts only for pairs that occur, so a long tail of rare items adds no overhead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.blocks import concatenated_ranges
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import top_n_per_group
from playlens.operators.sizing import shuffle_partition_count
from playlens.sources.scratch import materialize

PAIRS_PER_TILE = 2**21

_PAIRS_PER_BATCH = 2**20


def top_cooccurring_items(
    memberships: DataFrame, k: int, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Return the top-k ``(item, rank, partner, n_shared, n_groups)`` per item from distinct ``(group, item)`` rows.

    Ties go to the smaller partner ID. Counts are exact, and large groups are never truncated.
    """
    memberships = materialize(memberships)
    n_pairs = (
        memberships.groupBy("group").count().agg(F.sum(F.pow("count", 2))).first()[0]
        or 0
    )
    n_blocks = math.ceil(
        math.sqrt(
            max(n_pairs / pairs_per_tile, 2 * shuffle_partition_count(memberships))
        )
    )

    def top_k_in_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = []
        for pairs in (
            pairs for batch in batches for pairs in _expand_item_pairs(batch)
        ):
            grouped = pa.concat_tables([*pair_counts, pairs]).group_by(
                ["item", "partner"], use_threads=False
            )
            pair_counts = [
                grouped.aggregate([("n_shared", "sum")]).rename_columns(
                    pairs.column_names
                )
            ]
        items, partners, counts = (
            column.to_numpy() for column in pair_counts[0].columns
        )
        yield _top_k_per_item(items, partners, counts, k)
        if key[0] != key[1]:
            yield _top_k_per_item(partners, items, counts, k)

    tiles = _count_block_pair_itemsets(memberships, n_blocks).groupBy(
        "block", "other_block"
    )
    candidates = tiles.applyInArrow(
        top_k_in_tile, "item bigint, partner bigint, n_shared bigint"
    )
    top_partners = top_n_per_group(
        candidates, ["item"], [F.desc("n_shared"), "partner"], k
    )
    group_counts = memberships.groupBy("item").agg(F.count("*").alias("n_groups"))
    return top_partners.join(group_counts, "item").select(
        "item", "rank", "partner", "n_shared", "n_groups"
    )


def _count_block_pair_itemsets(memberships: DataFrame, n_blocks: int) -> DataFrame:
    """Count the groups with identical itemsets in two blocks, as ``(block, other_block, items, other_items, count)``.

    Pre-aggregating avoids skew: all rows for two very popular items would otherwise go to one task.
    """
    by_block = memberships.groupBy(
        "group", F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block")
    )
    itemsets = materialize(
        by_block.agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    joined = lookup_join(
        itemsets, itemsets.toDF("group", "other_block", "other_items"), "group"
    )
    within_block = (F.col("block") == F.col("other_block")) & (F.size("items") > 1)
    itemset_pairs = joined.filter(
        (F.col("block") < F.col("other_block")) | within_block
    )
    return itemset_pairs.groupBy("block", "other_block", "items", "other_items").count()


def _expand_item_pairs(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield the Cartesian product of each row's two itemsets, with the row's count, in bounded chunks."""
    items, other_items = (
        batch[name].flatten().to_numpy() for name in ("items", "other_items")
    )
    other_lengths = batch["other_items"].value_lengths().to_numpy()
    weights = batch["count"].to_numpy()
    other_offsets = np.cumsum(other_lengths) - other_lengths
    item_rows = np.repeat(
        np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(other_lengths[item_rows]) // _PAIRS_PER_BATCH))
        + 1
    )
    for chunk_items, rows in zip(
        np.split(items, split_points), np.split(item_rows, split_points)
    ):
        partners = other_items[
            concatenated_ranges(other_offsets[rows], other_lengths[rows])
        ]
        chunk_items, counts = (
            np.repeat(values, other_lengths[rows])
            for values in (chunk_items, weights[rows])
        )
        yield pa.table({"item": chunk_items, "partner": partners, "n_shared": counts})


def _top_k_per_item(
    items: np.ndarray, partners: np.ndarray, counts: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((partners, -counts, items))
    order = order[items[order] != partners[order]]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(items[order], items[order]) < k
    ]
    return pa.record_batch(
        {
            "item": items[top_indices],
            "partner": partners[top_indices],
            "n_shared": counts[top_indices],
        }
    )
