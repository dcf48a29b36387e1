"""Joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    shuffle_partition_count,
)
from playlens.sources.scratch import materialize

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Approximate maximum number of fact rows sorted by one task of a shuffle join.
FACTS_PER_TASK = 1_000_000

# The splits of a hot key are hashed to tasks. Keeping them small limits the skew caused by collisions.
_SPLITS_PER_TASK = 8


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to ``lookup``, which has few rows per key.

    A lookup table within the broadcast threshold is broadcast. A larger one uses a salted shuffle join: the fact rows
    of each hot key, including null, are split across tasks in proportion to its frequency, and its lookup rows are
    replicated to each split. This scans the keys of ``facts`` twice, so materialize it if it is expensive to compute.
    The number of tasks grows with the fact count, keeping task size bounded.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"lookup_join cannot do a '{how}' join")
    keys = [on] if isinstance(on, str) else list(on)
    if estimated_bytes(lookup) > broadcast_limit(lookup) and not _is_table_scan(lookup):
        # A derived table's size estimate can be far too high. Materializing it is cheaper than shuffling the facts.
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(*keys)
    n_facts, top_key_counts = _key_counts(facts, key_hash)
    n_tasks = max(shuffle_partition_count(facts), math.ceil(n_facts / FACTS_PER_TASK))
    hot_keys = F.broadcast(
        facts.sparkSession.createDataFrame(_plan_hot_key_salts(top_key_counts, n_tasks))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key_hash == F.col("_hash"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    # Equal keys have the same hash only if their types match.
    lookup = lookup.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, this one is stable across task retries. The leading columns, usually ids, distinguish
    # neighbouring rows, and the source partition id separates even identical rows.
    salt_cols = [name for name in facts.columns if name not in keys][:2]
    salted_facts = with_salt(
        facts,
        F.pmod(F.xxhash64(F.spark_partition_id(), *salt_cols), n_salts).cast("int"),
    )
    salted_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    if n_tasks > shuffle_partition_count(facts):
        # Spark partitions the facts to match this side. A repartition on them would be moved after a semi or anti join.
        salted_lookup = salted_lookup.repartition(n_tasks, *keys, "_salt")
    # Force a sort-merge join; otherwise the planner would use the compressed size and might still broadcast.
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _is_table_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain table scan with no transformations."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def _key_counts(facts: DataFrame, key_hash: Column) -> tuple[int, dict[int, int]]:
    """Return the total row count and the counts of the ``MAX_HOT_KEYS`` most frequent key hashes, in one scan."""
    counts = facts.select(key_hash.alias("_hash")).rollup("_hash").count()
    top_key_counts = dict(
        counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    # Null keys also have a hash, so only the rollup's grand total has a null hash.
    return top_key_counts.pop(None, 0), top_key_counts


def _plan_hot_key_salts(top_key_counts: dict[int, int], n_tasks: int) -> pa.Table:
    """Return ``(_hash, _salts)`` for the frequent keys that need more than one split."""
    split_size = max(1, sum(top_key_counts.values()) / (_SPLITS_PER_TASK * n_tasks))
    salts = {
        key: math.ceil(n_rows / split_size)
        for key, n_rows in top_key_counts.items()
        if n_rows > split_size
    }
    return pa.table(
        {
            "_hash": pa.array(salts.keys(), pa.int64()),
            "_salts": pa.array(salts.values(), pa.int32()),
        }
    )
