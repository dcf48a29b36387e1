"""Tests for block-partitioned alternating least squares (ALS) against a dense reference implementation."""

import pickle
import random
import re

import numpy as np
import pytest

from playlens.operators import factorization
from playlens.operators.factorization import Training, factorize, solve_users
from playlens.sources import files, scratch
from playlens.sources.scratch import materialize
from tests.support import physical_plan, settings, collect_sorted_tuples


def make_skewed_pairs():
    """Return (user, item) pairs where every user likes item 0 and user 0 likes every item."""
    rng = random.Random(3)
    pairs = {
        (user, 1 + user % 4 * 10 + rng.randrange(10))
        for user in range(300)
        for _ in range(3)
    }
    return sorted(
        pairs | {(user, 0) for user in range(320)} | {(0, item) for item in range(41)}
    )


def stored(spark, pairs, schema="user bigint, item bigint"):
    return materialize(spark.createDataFrame(pairs, schema).coalesce(2))


def matrix(vectors):
    return np.array([row[-1] for row in collect_sorted_tuples(vectors)])


def reference_dense_solve(preferences, factors, config):
    def solve(row):
        weights = 1 + config.confidence * row
        system = (
            factors.T * weights
        ) @ factors + config.regularization * row.sum() * np.eye(config.dimensions)
        return np.linalg.solve(system, (weights * row) @ factors)

    return np.array([solve(row) for row in preferences])


@pytest.mark.parametrize(
    "pairs_per_task", [10**6, 25], ids=["no_hot_key", "hot_keys_on_both_sides"]
)
def test_factors_match_dense_least_squares_regardless_of_partitioning(
    spark, pairs_per_task
):
    pairs = make_skewed_pairs()
    config = Training(iterations=2, pairs_per_task=pairs_per_task)
    pairs_df = stored(spark, pairs + pairs[::3])
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_batch_conf):
        actual = {
            side: collect_sorted_tuples(vectors)
            for side, vectors in factorize(pairs_df, config).items()
        }

    preferences = np.zeros((320, 41))
    preferences[tuple(zip(*pairs))] = 1
    users = matrix(
        factorization._build_factor_sides(pairs_df, 1, Training())[0].random_vectors()
    )
    for _ in range(config.iterations):
        items = reference_dense_solve(preferences.T, users, config)
        users = reference_dense_solve(preferences, items, config)
    for side, expected, n_pairs in (
        ("user", users, preferences.sum(axis=1)),
        ("item", items, preferences.sum(axis=0)),
    ):
        assert [row[:2] for row in actual[side]] == list(enumerate(n_pairs))
        assert np.array([row[2] for row in actual[side]]) == pytest.approx(
            expected, abs=5e-6
        )
    scores = users @ items.T
    assert (
        np.mean([(scores[user] < scores[user, item]).mean() for user, item in pairs])
        > 0.9
    )


def test_vector_is_sent_once_per_block_and_never_to_hot_keys(spark):
    pairs = spark.range(6000).selectExpr(
        "id % 1000 AS user", "IF(id < 2000, -1, id % 37) AS item"
    )
    users, items = factorization._build_factor_sides(
        materialize(pairs), 6000, Training(pairs_per_task=1500)
    )
    messages_to_items = materialize(users.offer(users.random_vectors()))

    def get_message_stats(messages):
        payloads = [pickle.loads(row.parcel) for row in messages.collect()]
        return (
            len(payloads),
            sum(len(payload[2]) for payload in payloads),
            sum(len(payload[3]) for payload in payloads),
        )

    n_messages, n_vectors, n_moments = get_message_stats(messages_to_items)
    block_id = factorization._block_id("item", 4)
    assert (n_messages, n_moments) == (4 * 4, 4)
    assert (
        n_vectors
        == pairs.filter("item >= 0").select("user", block_id).distinct().count()
    )
    assert get_message_stats(items.step(messages_to_items)) == (4 * 4, 38 * 4, 0)
    flagged_df = pairs.selectExpr(
        "*", "item < 0 AS item_is_hot", "false AS user_is_hot"
    )
    assert (
        factorization._build_routing_rows("item", flagged_df, 4)
        .filter("is_hot")
        .count()
        == 4
    )


def test_iterations_do_not_rescan_pairs_and_retain_only_latest_checkpoint(
    spark, monkeypatch
):
    pairs = materialize(
        spark.range(200, numPartitions=2).selectExpr(
            "id % 50 AS user", "id % 7 AS item"
        )
    )
    checkpoints, original_store = [], scratch._store

    def store_spy(df, scope):
        result = original_store(df, scope)
        if "parcel" in df.columns:
            checkpoints.append(
                (physical_plan(df), set(df.inputFiles()), result.inputFiles()[0])
            )
        return result

    monkeypatch.setattr(scratch, "_store", store_spy)
    monkeypatch.setattr(factorization, "ITERATIONS_PER_STORE", 2)
    vectors = factorize(pairs, Training(iterations=5))
    assert all(
        "Join" not in plan and inputs.isdisjoint(pairs.inputFiles())
        for plan, inputs, _ in checkpoints
    )
    assert len(re.findall(r"Exchange .*\(block", checkpoints[-1][0])) == 2 * 2
    assert [files.exists(spark, path) for _, _, path in checkpoints] == [False, True]
    assert (vectors["user"].count(), vectors["item"].count()) == (50, 7)


def test_solve_users_supports_string_ids_and_uses_all_item_factors(spark):
    config = Training(dimensions=4, pairs_per_task=3)
    items = np.random.default_rng(0).normal(size=(30, 4))
    pairs = [
        ("007", 1),
        ("7", 1),
        ("7", 2),
        ("É", 29),
        *[("", item) for item in range(8)],
    ]
    item_factors_df = spark.createDataFrame(
        list(enumerate(items.tolist())), "item bigint, features array<float>"
    )
    actual = solve_users(
        stored(spark, pairs, "user string, item bigint"), item_factors_df, config
    )
    preferences = np.array(
        [
            [(user, item) in pairs for item in range(30)]
            for user in ("", "007", "7", "É")
        ],
        float,
    )
    assert matrix(actual) == pytest.approx(
        reference_dense_solve(preferences, items, config), abs=1e-5
    )
