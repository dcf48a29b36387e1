"""Matrix factorization from positive pairs, with no limit on the number of pairs per user or item.

Implements alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, "Collaborative Filtering for
Implicit Feedback Datasets", 2008). Users and items are hash-partitioned into blocks, and each block's routing table is
built once from the pairs. A step is then a single shuffle, which sends a vector once to each block that needs it rather
than once per pair. The same messages carry the Gram matrix, so nothing passes through the driver.

Initial vectors are derived from hashes of the ids, and the results do not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.concurrency import map_concurrently
from playlens.operators.blocks import as_matrix
from playlens.operators.factor_blocks import (
    RoutingTable,
    gram_matrix,
    pack_messages,
    plan_routes,
    solve_block,
)
from playlens.operators.joins import lookup_join
from playlens.sources.scratch import materialize, short_lived

# Checkpoint interval for the messages. Bounds both the plan size and the recomputation after an executor is lost.
ITERATIONS_PER_STORE = 6

# Small inputs are spread across idle cores only while at least this many pairs remain between any two blocks.
_MIN_PAIRS_PER_MESSAGE = 1024

_MESSAGE_SCHEMA = "block int, parcel binary"
_OTHER_SIDE = {"user": "item", "item": "user"}


class Training(NamedTuple):
    """Training settings. ``confidence`` is the extra weight of a positive pair relative to an unobserved one."""

    dimensions: int = 16
    iterations: int = 12
    confidence: float = 10.0
    regularization: float = 0.3
    seed: int = 42
    pairs_per_task: int = 2_000_000


def factorize(
    pairs: DataFrame, training: Training = Training()
) -> dict[str, DataFrame]:
    """Factorize materialized ``(user, item)`` pairs into ``(user, n_partners, features)`` and the same per ``item``.

    Ids must be non-null numbers or strings. Duplicate pairs count once. The last step is evaluated lazily.
    """
    if training.iterations < 1:
        raise ValueError("Training needs at least one iteration")
    users, items = _build_factor_sides(pairs, pairs.count(), training)

    def run_iterations(iterations: int) -> DataFrame:
        with short_lived() as checkpoint:
            n_previous = iterations - ITERATIONS_PER_STORE
            messages = (
                run_iterations(n_previous)
                if n_previous > 0
                else users.offer(users.random_vectors())
            )
            for _ in range(min(iterations, ITERATIONS_PER_STORE)):
                messages = users.step(items.step(messages))
            return checkpoint(messages)

    messages_to_items = run_iterations(training.iterations - 1)
    return {
        "user": users.vectors(items.step(messages_to_items)),
        "item": items.vectors(messages_to_items),
    }


def solve_users(
    pairs: DataFrame, item_vectors: DataFrame, training: Training = Training()
) -> DataFrame:
    """Compute ``(user, n_partners, features)`` from materialized pairs and the ``(item, features)`` of all items."""
    users, items = _build_factor_sides(
        pairs, pairs.count() + item_vectors.count(), training
    )
    return users.vectors(items.offer(item_vectors))


class _FactorSide(NamedTuple):
    """The user or item side. ``blocks`` is materialized and has one ``(number, keys, routes)`` row per block."""

    name: str
    blocks: DataFrame
    n_blocks: int
    training: Training

    def random_vectors(self) -> DataFrame:
        dims = F.sequence(F.lit(0), F.lit(self.training.dimensions - 1))
        features = F.transform(
            dims,
            lambda dim: F.xxhash64(F.lit(self.training.seed), dim, self.name) / 2.0**63,
        )
        return self.blocks.select(F.explode("keys").alias(self.name)).withColumn(
            "features", features
        )

    def offer(self, vectors: DataFrame) -> DataFrame:
        """Pack ``vectors`` into messages for the other side. Unpaired vectors still contribute to the Gram matrix."""
        name, n_blocks = self.name, self.n_blocks

        def pack_block(rows: pa.Table, block: pa.Table) -> pa.Table:
            rows = rows.sort_by(name)
            matrix = as_matrix(rows["features"].combine_chunks()).astype(np.float32)
            routes, paired = RoutingTable(), matrix[:0]
            if block.num_rows:
                routes = _unpack_routes(block)
                paired = matrix[
                    pc.index_in(block["keys"][0].values, rows[name]).to_numpy()
                ]
            return pack_messages(
                rows["block"][0].as_py(), routes, paired, gram_matrix(matrix), n_blocks
            )

        with_block_id = vectors.select(
            _block_id(name, n_blocks).alias("block"), name, "features"
        )
        return self._per_block(
            with_block_id, ["keys", "routes"], pack_block, _MESSAGE_SCHEMA
        )

    def step(self, messages: DataFrame) -> DataFrame:
        """Solve this side from the other side's messages and return the outgoing messages."""
        n_blocks = self.n_blocks
        weights = (self.training.confidence, self.training.regularization)

        def solve_and_pack(received: pa.Table, block: pa.Table) -> pa.Table:
            if not block.num_rows:
                return received.schema.empty_table()
            routes = _unpack_routes(block)
            vectors, _ = solve_block(routes, received["parcel"], *weights)
            return pack_messages(
                block["number"][0].as_py(),
                routes,
                vectors,
                gram_matrix(vectors),
                n_blocks,
            )

        return self._per_block(messages, ["routes"], solve_and_pack, _MESSAGE_SCHEMA)

    def vectors(self, messages: DataFrame) -> DataFrame:
        """Solve this side from the other side's messages and return one row per key."""
        columns = [self.name, "n_partners", "features"]
        n_dims = self.training.dimensions
        weights = (self.training.confidence, self.training.regularization)

        def solve_vectors(received: pa.Table, block: pa.Table) -> pa.Table:
            vectors = np.empty((0, n_dims), np.float32)
            n_partners = np.empty(0, np.int64)
            if block.num_rows:
                vectors, n_partners = solve_block(
                    _unpack_routes(block), received["parcel"], *weights
                )
            features = pa.FixedSizeListArray.from_arrays(vectors.ravel(), n_dims).cast(
                pa.list_(pa.float32())
            )
            return pa.table(
                [block["keys"].combine_chunks().flatten(), n_partners, features],
                columns,
            )

        key_type = self.blocks.schema["keys"].dataType.elementType.simpleString()
        schema = f"{self.name} {key_type}, n_partners bigint, features array<float>"
        return self._per_block(messages, ["keys", "routes"], solve_vectors, schema)

    def _per_block(
        self,
        df: DataFrame,
        columns: list[str],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        # Alias the columns to disambiguate this reference to the blocks from earlier ones. All reuse one shuffle.
        blocks = self.blocks.selectExpr(
            *[f"{name} AS {name}" for name in ["number", *columns]]
        )
        grouped_rows = df.repartitionById(self.n_blocks, "block").groupBy("block")
        grouped_blocks = blocks.repartitionById(self.n_blocks, "number").groupBy(
            "number"
        )
        return grouped_rows.cogroup(grouped_blocks).applyInArrow(func, schema)


def _build_factor_sides(
    pairs: DataFrame, n_rows: int, training: Training
) -> list[_FactorSide]:
    """Build the user and item sides, with enough blocks for ``n_rows`` rows."""
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    # Use at least two blocks: with a single partition, Spark would add an extra shuffle before every step.
    n_blocks = max(
        2,
        -(-n_rows // training.pairs_per_task),
        min(cores, math.isqrt(n_rows // _MIN_PAIRS_PER_MESSAGE)),
    )
    for name in _OTHER_SIDE:
        pairs = _with_hot_flag(
            pairs,
            name,
            training.pairs_per_task if n_rows > training.pairs_per_task else None,
        )

    def plan_block(rows: pa.Table) -> pa.Table:
        keys, routes = plan_routes(rows, n_blocks)
        key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
        return pa.table(
            {
                "number": rows["number"][:1],
                "keys": key_list,
                "routes": [routes.packed()],
            }
        )

    def build_side(name: str) -> _FactorSide:
        schema = f"number int, keys array<{pairs.schema[name].dataType.simpleString()}>, routes binary"
        by_block = (
            _build_routing_rows(name, pairs, n_blocks)
            .repartitionById(n_blocks, "number")
            .groupBy("number")
        )
        return _FactorSide(
            name,
            materialize(by_block.applyInArrow(plan_block, schema)),
            n_blocks,
            training,
        )

    return map_concurrently(pairs.sparkSession, build_side, _OTHER_SIDE)


def _with_hot_flag(pairs: DataFrame, name: str, max_pairs: int | None) -> DataFrame:
    flag_col = f"{name}_is_hot"
    if max_pairs is None:
        return pairs.withColumn(flag_col, F.lit(False))
    hot_keys = (
        pairs.groupBy(name)
        .agg((F.count("*") > max_pairs).alias(flag_col))
        .filter(flag_col)
    )
    return lookup_join(pairs, materialize(hot_keys), name, "left").fillna(
        {flag_col: False}
    )


def _build_routing_rows(name: str, pairs: DataFrame, n_blocks: int) -> DataFrame:
    """Build one side's input to ``plan_routes``. A hot key is reduced to about one row per partner block."""
    other = _OTHER_SIDE[name]
    rows = pairs.select(
        _block_id(name, n_blocks).alias("number"),
        F.col(name).alias("key"),
        F.col(f"{name}_is_hot").alias("is_hot"),
        F.when(~F.col(f"{name}_is_hot") | F.col(f"{other}_is_hot"), F.col(other)).alias(
            "partner"
        ),
        _block_id(other, n_blocks).alias("partner_block"),
        F.col(f"{other}_is_hot").alias("partner_is_hot"),
    )
    return rows.filter("NOT is_hot").union(rows.filter("is_hot").distinct())


def _block_id(name: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(n_blocks)).cast("int")


def _unpack_routes(block: pa.Table) -> RoutingTable:
    return RoutingTable.unpacked(block["routes"][0].as_py())
