"""Connected components.

Large-star and small-star steps turn every component into a star around its smallest node, in practice in a
logarithmic number of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Before
every shuffle, each task also contracts its own edges to stars, so a dense cluster is never shuffled edge by edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.joins import lookup_join
from playlens.sources.scratch import materialize

LINKS_PER_BATCH = 2**20


def connected_components(
    links: DataFrame, links_at_a_time: int = LINKS_PER_BATCH
) -> DataFrame:
    """Return ``(node, root)`` for an edge list of two numeric columns. ``root`` is the component's smallest node.

    Roots and nodes that have only self-loops are omitted.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _rebatch(batches, links_at_a_time))

    def contract_edges(df: DataFrame) -> DataFrame:
        return df.mapInArrow(contract_partition, "node bigint, root bigint")

    stars = materialize(
        contract_edges(
            links.select([F.col(name).cast("bigint") for name in links.columns])
        )
    )
    # Give each partition a full batch: the more edges a task contracts at once, the fewer iterations are needed.
    n_partitions = stars.count() // links_at_a_time + 1
    while True:
        stars = materialize(contract_edges(stars.distinct().coalesce(n_partitions)))
        if _are_disjoint_stars(stars):
            return stars
        stars = _small_star(materialize(_large_star(stars)))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` with in-memory union-find, returning each node's smallest connected node."""
    roots, left, right = roots.copy(), roots[left], roots[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _smallest_roots(stars: DataFrame) -> DataFrame:
    return stars.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Reattach each node to the smallest root of its current root, if there is one."""
    joined = lookup_join(
        stars, _smallest_roots(stars).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Keep every node's smallest root, and attach its other roots to that one."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(stars, _smallest_roots(stars), "node")
    return joined.select(node.alias("node"), F.col("smallest").alias("root"))


def _are_disjoint_stars(stars: DataFrame) -> bool:
    endpoints = stars.select("node", F.lit(True).alias("is_leaf")).union(
        stars.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= batch_size:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches(
                batch_size
            )
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable within the batch."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
