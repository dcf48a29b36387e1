"""Exact k-means on integer vectors, using Lloyd's algorithm with the dimensions split into shards.

The vectors are split once into *column blocks*, each holding up to a few thousand rows of one shard. Every iteration
computes partial distances from each column block to its shard's centroid slice, sums them per row with ``reduceByKey``,
picks the nearest centroid, and updates each shard's slice. No task needs a full vector or centroid, and because blocks
are pre-aggregated before the shuffle, large clusters do not cause skew.

Integer sums are exact, so the result does not depend on partitioning or task retries.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numbers import is_finite
from playlens.llm.column_blocks import (
    add_distances,
    cluster_sums,
    moved,
    downcast_integers,
    nearest_centroids,
    partial_distances,
)
from playlens.operators.blocks import as_matrix
from playlens.sources.scratch import materialize, short_lived

# Size limit for the centroids, which are collected to the driver and broadcast.
MAX_CENTROID_COMPONENTS = 2**25

# Maximum number of rows and of point-to-centroid distances per block.
BLOCK_ROWS = 2048
_DISTANCES_PER_BLOCK = 2**20

# Target number of partial distances per reduce task.
_DISTANCES_PER_TASK = 2**24

# Maximum fan-in of the tree aggregation of cluster sums.
SUMS_PER_TASK = 1024

# Stride that gives each task its own range of block ids. It is prime so that ids spread over any number of partitions.
_BLOCK_NUMBERS_PER_TASK = 1_000_000_007

_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_MAX_BIGINT = 2**63 - 1


class Clustering(NamedTuple):
    """The materialized ``(vec_id, cluster, distance)`` of every valid vector, and the centroid of each cluster."""

    assignments: DataFrame
    centroids: list[list[int]]

    def clusters(self) -> DataFrame:
        """Return ``(cluster, centroid, size, inertia)`` per cluster, with centroid components as decimal strings."""
        rows = [
            (cluster_id, list(map(str, centroid)))
            for cluster_id, centroid in enumerate(self.centroids)
        ]
        centroids = self.assignments.sparkSession.createDataFrame(
            rows, "cluster int, centroid array<string>"
        )
        totals = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), exact_sum("distance").alias("sum")
        )
        inertia = (
            F.when(F.col("size").isNull(), 0).otherwise(F.col("sum")).alias("inertia")
        )
        return (
            centroids.join(totals, "cluster", "left")
            .select("*", inertia)
            .drop("sum")
            .fillna({"size": 0})
        )


def exact_sum(col_name: str) -> Column:
    """Sum a distance column, returning null if any value is null or the total overflows a bigint."""
    return F.when(F.count(col_name) == F.count("*"), F.try_sum(col_name))


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    rounds: int,
    *,
    scale: float = 256,
    seed: int = 0,
    shard_width: int = 32,
) -> Clustering:
    """Cluster ``(vec_id, embedding)`` rows, quantizing each component ``x`` to the integer ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to the nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the floored
    mean of its vectors. An empty cluster keeps its centroid. Iteration stops early once no centroid changes, and a
    final assignment pass follows the last iteration.

    Vectors that are null, have the wrong size, or contain a null or non-finite component are dropped. Every other row
    gets one result, including duplicates and rows with a null id; null ids are chosen last as initial centroids. With
    fewer than ``k`` vectors there are as many clusters as vectors, possibly zero. A squared distance that overflows a
    bigint is still compared exactly, but is reported as null. Other columns are ignored.
    """
    if not 0 < k * dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids must have between 1 and {MAX_CENTROID_COMPONENTS} components in all"
        )
    is_valid = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: is_finite(x * float(scale))
    )
    valid_vectors = vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    shards = [
        slice(start, start + shard_width) for start in range(0, dimensions, shard_width)
    ]
    block_rows = max(1, min(BLOCK_ROWS, _DISTANCES_PER_BLOCK // k))

    with short_lived() as materialize_result:
        blocks = materialize(
            _build_row_blocks(valid_vectors, scale, shards, block_rows)
        )
        n_blocks, n_vectors = blocks.agg(F.count("*"), F.sum(F.size("vec_id"))).first()
        if not n_blocks:
            return Clustering(
                vectors.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA), []
            )
        initial_centroids = _quantize(
            _sample_initial_centroids(valid_vectors, n_vectors, k, seed), scale
        )
        slices = [downcast_integers(initial_centroids[:, shard]) for shard in shards]

        cores = vectors.sparkSession.sparkContext.defaultParallelism
        tasks_per_shard = max(
            math.ceil(n_vectors * k / _DISTANCES_PER_TASK),
            min(n_blocks, cores // len(shards)),
        )
        sharded = _ShardedVectors(blocks, len(shards), tasks_per_shard)
        try:
            for _ in range(rounds):
                previous_slices, slices = slices, sharded.next_centroids(slices)
                if all(map(np.array_equal, previous_slices, slices)):
                    break
            assigned = blocks.select("block", "vec_id").join(
                sharded.assignments(slices), "block"
            )
            assignments = materialize_result(
                assigned.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance")))
            )
        finally:
            sharded.release()
    return Clustering(
        assignments, np.hstack([part.astype(object) for part in slices]).tolist()
    )


class _ShardedVectors:
    """Column blocks keyed by ``block * n_shards + shard``, so that each partition holds a single shard.

    The blocks are shuffled once and cached. Lost partitions are recomputed from the materialized row blocks.
    """

    def __init__(self, blocks: DataFrame, n_shards: int, tasks_per_shard: int):
        self._spark = blocks.sparkSession
        self._n_shards = n_shards
        sliced = blocks.select("block", F.posexplode("slices")).select(
            F.col("block") * n_shards + F.col("pos"), "col"
        )
        partitioned = sliced.rdd.map(tuple).partitionBy(n_shards * tasks_per_shard)
        self._blocks = partitioned.mapValues(pickle.loads).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._n_tasks = self._blocks.getNumPartitions()

    def next_centroids(self, slices: list[np.ndarray]) -> list[np.ndarray]:
        """Run one iteration: send each block's assignments to its shards and update every shard's centroid slice."""
        n_shards = self._n_shards
        n_clusters = len(slices[0])
        broadcasts = self._broadcast(slices)

        def replicate_to_shards(assignment: tuple) -> list[tuple]:
            block, (clusters, _) = assignment
            return [(block * n_shards + shard, clusters) for shard in range(n_shards)]

        clusters = (
            self._nearest(broadcasts)
            .flatMap(replicate_to_shards)
            .partitionBy(self._n_tasks)
        )
        labelled = self._blocks.join(clusters, self._n_tasks)
        totals = self._added_per_shard(
            labelled.mapValues(lambda pair: cluster_sums(*pair, n_clusters))
        )
        updated = totals.map(
            lambda item: (item[0], moved(broadcasts[item[0]].value, item[1]))
        )
        by_shard = updated.collectAsMap()
        updated.cleanShuffleDependencies()
        for broadcast in broadcasts:
            broadcast.destroy()
        return [by_shard[shard] for shard in range(n_shards)]

    def assignments(self, slices: list[np.ndarray]) -> DataFrame:
        """Return ``(block, cluster, distance)``, with both arrays in the block's row order."""

        def to_row(assignment: tuple) -> tuple:
            block, (clusters, distances) = assignment
            return (
                block,
                clusters.tolist(),
                [d if d <= _MAX_BIGINT else None for d in distances.tolist()],
            )

        rows = self._nearest(self._broadcast(slices)).map(to_row)
        return self._spark.createDataFrame(
            rows, "block bigint, cluster array<int>, distance array<bigint>"
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _added_per_shard(self, sums: RDD) -> RDD:
        """Tree-aggregate the sums into ``(shard, total)``. Each level preserves ``key % n_shards``, the shard id."""
        n_groups = self._n_tasks // self._n_shards
        while True:
            n_groups = math.ceil(n_groups / SUMS_PER_TASK)
            n_keys = n_groups * self._n_shards
            sums = sums.map(
                lambda item, n_keys=n_keys: (item[0] % n_keys, item[1])
            ).reduceByKey(operator.add, n_keys)
            if n_groups == 1:
                return sums

    def _nearest(self, broadcasts: list[Broadcast]) -> RDD:
        def to_distances(item: tuple) -> tuple:
            block, shard = divmod(item[0], len(broadcasts))
            return block, partial_distances(item[1], broadcasts[shard].value)

        return (
            self._blocks.map(to_distances)
            .reduceByKey(add_distances, self._n_tasks)
            .mapValues(nearest_centroids)
        )

    def _broadcast(self, slices: list[np.ndarray]) -> list[Broadcast]:
        return [self._spark.sparkContext.broadcast(part) for part in slices]


def _build_row_blocks(
    vectors: DataFrame, scale: float, shards: list[slice], block_rows: int
) -> DataFrame:
    """Pack vectors into ``(block, vec_id, slices)`` rows, with one pickled matrix of quantized values per shard."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, block_rows)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        for block_id, rows in enumerate(
            blocks, TaskContext.get().partitionId() * _BLOCK_NUMBERS_PER_TASK
        ):
            points = _quantize(rows["embedding"], scale)
            slices = [
                pickle.dumps(downcast_integers(points[:, shard])) for shard in shards
            ]
            ids = pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"])
            yield pa.record_batch(
                {"block": [block_id], "vec_id": ids, "slices": [slices]}
            )

    return vectors.mapInArrow(
        pack_blocks, "block bigint, vec_id array<bigint>, slices array<binary>"
    )


def _sample_initial_centroids(
    vectors: DataFrame, n_vectors: int, k: int, seed: int
) -> pa.ListArray:
    """Return the ``k`` vectors with the smallest digests, trying a digest cutoff first to limit data transfer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    digest_cutoff = f"{min((2 * k + 64) * 16**16 // n_vectors, 16**16 - 1):016x}"
    for candidates in (vectors.filter(digest < digest_cutoff), vectors):
        sample = (
            candidates.orderBy(digest.asc_nulls_last(), "embedding").limit(k).toArrow()
        )
        if len(sample) == min(k, n_vectors):
            break
    return sample["embedding"].combine_chunks()


def _quantize(embeddings: pa.ListArray, scale: float) -> np.ndarray:
    return np.floor(scale * as_matrix(embeddings))
