"""Tests for the generic operators, against brute-force results and on skewed data."""

import random
from collections import Counter
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import prefilter
from playlens.operators.components import connected_components
from playlens.operators.cooccurrence import top_cooccurring_items
from playlens.operators.joins import lookup_join
from playlens.operators.numbering import number_rows, running_total
from playlens.operators.quantiles import exact_quantiles
from playlens.operators.ranking import (
    keep_first,
    keep_last,
    top_n_groups,
    top_n_per_group,
)
from playlens.operators.sampling import sample_exactly
from playlens.operators.sizing import decoded_bytes, estimated_bytes, spread
from playlens.sources.scratch import materialize
from tests.support import (
    largest_partition_fraction,
    physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 9000, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup = spark.createDataFrame(
        [(7, "a"), (7, "b"), (10, "c"), (None, "d"), (-1, "e")], "key int, name string"
    )
    assert collect_sorted_tuples(
        lookup_join(skewed, lookup, "key", how)
    ) == collect_sorted_tuples(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, skewed):
    lookup = spark.range(500).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert largest_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
    assert largest_partition_fraction(lookup_join(skewed, lookup, "key", "left")) < 0.25


def test_salted_join_distributes_hot_key_from_single_partition(spark, as_if_large):
    facts = spark.range(0, 9000, numPartitions=1).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 500)
    )
    assert (
        largest_partition_fraction(
            lookup_join(facts, spark.range(500).toDF("key"), "key", "left")
        )
        < 0.25
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, as_if_large, skewed):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    block_manager_id = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().blockManagerId()
    )
    numbered = number_rows(spark.range(500).toDF("key"), ["key"], "number")
    joined = lookup_join(skewed.repartition(5), numbered, "key", "left")
    expected = collect_sorted_tuples(joined)
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    )[-3:]:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert collect_sorted_tuples(joined) == expected


def test_only_small_lookups_are_broadcast(spark, skewed):
    large = spark.range(4_000_000).select(F.xxhash64("id").alias("key"))
    small = spark.range(100).toDF("key")
    overestimated = large.filter("key % 1000 = 0")
    for lookup, expect_shuffle in (
        (small, False),
        (overestimated, False),
        (large, True),
    ):
        assert (
            "SortMergeJoin" in physical_plan(lookup_join(skewed, lookup, "key", "left"))
        ) == expect_shuffle


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, skewed):
    labels = F.array_repeat(F.struct(F.lit("label " * 200).alias("name")), 5).alias(
        "labels"
    )
    lookup = materialize(spark.range(5000).select(F.col("id").alias("key"), labels))
    assert estimated_bytes(lookup) < 10**6 < 30 * 10**6 < decoded_bytes(lookup)
    assert "SortMergeJoin" in physical_plan(lookup_join(skewed, lookup, "key", "left"))


@pytest.mark.parametrize("slot_bits", [1, 20], ids=["full_filter", "sparse_filter"])
def test_prefiltered_joins_match_plain_joins(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(prefilter, "SLOT_BITS", slot_bits)
    probe_df = spark.range(900, numPartitions=2).selectExpr(
        "nullif(id % 700, 5) AS key", "id AS payload"
    )
    build_df = spark.range(0, 1000, 5, numPartitions=1).selectExpr(
        "nullif(id, 10) AS key", "-id AS finding"
    )
    for join, how in (
        (prefilter.inner_join, "inner"),
        (prefilter.left_join, "left"),
        (prefilter.anti_join, "anti"),
    ):
        assert collect_sorted_tuples(
            join(probe_df, build_df, ["key"])
        ) == collect_sorted_tuples(probe_df.join(build_df, "key", how))
    n_candidates = prefilter.bloom_filter_rows(
        probe_df, build_df, ["key"], slot_bits
    ).count()
    assert n_candidates < 200 if slot_bits == 20 else n_candidates > 800


@pytest.mark.parametrize(
    "types",
    [("bigint", "int"), ("smallint", "double"), ("string", "bigint")],
    ids="_and_".join,
)
def test_prefiltered_joins_match_keys_of_different_types(spark, types):
    probe_df = spark.range(300, numPartitions=1).selectExpr(
        f"CAST(id AS {types[0]}) AS key", "id AS payload"
    )
    build_df = spark.range(100, numPartitions=1).selectExpr(
        f"CAST(id AS {types[1]}) AS key", "-id AS finding"
    )
    for join, how in (
        (prefilter.inner_join, "inner"),
        (prefilter.left_join, "left"),
        (prefilter.anti_join, "anti"),
    ):
        assert collect_sorted_tuples(
            join(probe_df, build_df, ["key"])
        ) == collect_sorted_tuples(probe_df.join(build_df, "key", how))


def test_prefilter_is_skipped_above_max_keys(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "MAX_KEYS", 50)
    probe_df = spark.range(900, numPartitions=2).selectExpr(
        "id AS payload", "nullif(id % 700, 5) AS key"
    )
    for n_keys, is_filtered in ((20, True), (200, False)):
        build_df = spark.range(200, numPartitions=1).selectExpr(
            f"id % {n_keys} AS key", "-id AS finding"
        )
        for join, how in ((prefilter.left_join, "left"), (prefilter.anti_join, "anti")):
            joined = join(probe_df, build_df, ["key"])
            assert ("Union" in physical_plan(joined)) == is_filtered
            assert collect_sorted_tuples(joined) == collect_sorted_tuples(
                probe_df.join(build_df, "key", how)
            )


def test_bloom_filter_false_positive_rate_is_low_at_five_keys_per_word(spark):
    non_members = spark.range(10**6, 10**6 + 50_000)
    members = spark.range(5 * 2**10)
    assert (
        prefilter.bloom_filter_rows(non_members, members, ["id"], slot_bits=10).count()
        < 0.02 * 50_000
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in physical_plan(spread(spark.range(10**6)))
    assert "Exchange" not in physical_plan(spread(spark.range(10**12)))


def test_deduplication_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(2, None, "b"), (1, None, None), (3, "k", "c")],
        "place int, key string, value string",
    )
    assert collect_sorted_tuples(keep_first(df, ["key"], ["place"])) == [
        (1, None, None),
        (3, "k", "c"),
    ]
    assert collect_sorted_tuples(keep_last(df, ["key"], ["place"])) == [
        (2, None, "b"),
        (3, "k", "c"),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(
        top_n_per_group(skewed.withColumn("value", F.rand(1)), ["key"], ["value"], 3)
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_top_n_groups_skips_nulls_and_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [(key,) for key in [None, None, None, "b", "a", "c", "c"]], "key string"
    )
    assert collect_sorted_tuples(
        top_n_groups(df, ["key"], F.count("*").alias("n"), 2)
    ) == [(1, "c", 2), (2, "a", 1)]


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    numbered = number_rows(
        spark.range(3000).select(F.col("id").cast("string")), ["id"], "number"
    )
    assert collect_sorted_tuples(numbered) == [
        (text, number) for number, text in enumerate(sorted(map(str, range(3000))), 1)
    ]
    assert number_rows(spark.range(0), ["id"], "number").isEmpty()


def test_running_totals_span_partitions_and_reset_per_group(spark, as_if_large):
    df = spark.range(1000).withColumn("hot", F.col("id") % 10 > 0)
    expected = []
    for is_hot in (False, True):
        values = [value for value in range(1000) if (value % 10 > 0) == is_hot]
        expected += [
            (value, is_hot, cumsum, sum(values))
            for value, cumsum in zip(values, accumulate(values))
        ]
    assert collect_sorted_tuples(running_total(df, ["hot"], ["id"], "id")) == sorted(
        expected
    )


def test_quantiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.normal(size=2000).tolist(),
        "copies": [1.0] * 99 + [2.0],
        "two": [1.0, 4.0],
        "one": [3.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    actual = exact_quantiles(
        df, ["name"], "value", {"low": 0.0, "third": 1 / 3, "middle": 0.5, "high": 1.0}
    )
    assert {name: quantiles for name, *quantiles in actual.collect()} == {
        name: pytest.approx(np.quantile(values, [0, 1 / 3, 0.5, 1]).tolist())
        for name, values in groups.items()
    }


def test_sampling_is_exact_uniform_and_deterministic(spark):
    population = spark.range(50_000)
    sample = collect_sorted_tuples(sample_exactly(population, "id", 10_000, seed=42))
    assert len(set(sample)) == len(sample) == 10_000
    assert np.mean([row_id < 25_000 for (row_id,) in sample]) == pytest.approx(
        0.5, abs=0.015
    )
    assert (
        collect_sorted_tuples(
            sample_exactly(population.repartition(3), "id", 10_000, seed=42)
        )
        == sample
    )
    assert (
        collect_sorted_tuples(sample_exactly(population, "id", 10_000, seed=43))
        != sample
    )
    assert sample_exactly(spark.range(5), "id", 10, seed=42).count() == 5


def test_connected_components_handles_long_chains_and_hubs(spark, as_if_large):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (2000, 2000),
        (-5, 2**62),
        (2**62, -5),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_at_a_time=2
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert collect_sorted_tuples(actual) == [*expected, (2**62, -5)]


@pytest.mark.parametrize("pairs_per_tile", [20, 2**21])
def test_cooccurrence_matches_brute_force_with_large_group_and_hot_items(
    spark, pairs_per_tile
):
    rng = random.Random(2)
    groups = [{0, 1, *rng.sample(range(40), rng.randint(0, 4))} for _ in range(200)] + [
        set(range(60)),
        {99},
    ]
    pair_counts = Counter(pair for items in groups for pair in permutations(items, 2))
    expected = [
        (item, rank, other_item, -neg_count, sum(item in items for items in groups))
        for item in range(60)
        for rank, (neg_count, other_item) in enumerate(
            sorted((-n, b) for (a, b), n in pair_counts.items() if a == item)[:5], 1
        )
    ]
    memberships = [
        (group, item) for group, items in enumerate(groups) for item in items
    ]
    df = spark.createDataFrame(memberships, "group int, item bigint")
    assert (
        collect_sorted_tuples(top_cooccurring_items(df, 5, pairs_per_tile)) == expected
    )
