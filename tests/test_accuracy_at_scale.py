"""Tests that recommender evaluation keeps rankings distributed."""

import numpy as np

from playlens.models.embeddings import Embeddings
from playlens.plans.collaborative import ACCURACY_DEPTHS, topk_accuracy
from playlens.sources.scratch import materialize
from tests.support import (
    get_executed_plan_nodes,
    count_shuffled_rows,
    collect_sorted_tuples,
)


def test_rankings_are_not_broadcast_and_only_hits_are_shuffled(spark):
    rng = np.random.default_rng(1)
    user_vectors = rng.normal(size=(50, 4))
    item_vectors = rng.normal(size=(150, 4))

    def make_embeddings_df(entity, vectors):
        rows = [
            (entity_id, 1, vector) for entity_id, vector in enumerate(vectors.tolist())
        ]
        return materialize(
            spark.createDataFrame(
                rows, f"{entity}_id bigint, n_pairs bigint, features array<double>"
            )
        )

    pairs_df = spark.range(50).selectExpr("id AS user_id", "id AS item_id")
    result_df = topk_accuracy(
        Embeddings(
            make_embeddings_df("user", user_vectors),
            make_embeddings_df("item", item_vectors),
            None,
        ),
        pairs_df,
    )
    scores = user_vectors @ item_vectors.T
    ranks = (scores > scores.diagonal()[:, None]).sum(axis=1)
    assert collect_sorted_tuples(result_df) == [
        (k, 50, np.mean(ranks < k), min(k / 50, 1)) for k in ACCURACY_DEPTHS
    ]
    broadcast_nodes = [
        node
        for node in get_executed_plan_nodes(result_df)
        if node.nodeName() == "BroadcastExchange"
    ]
    assert not any(
        "user_id" in list(node.schema().fieldNames()) for node in broadcast_nodes
    )
    assert count_shuffled_rows(result_df, "rank") <= 50
