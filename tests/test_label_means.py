"""Tests for computing game embeddings in bulk by averaging their label embeddings."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from playlens.models.label_embeddings import LabelEmbeddings
from tests.support import get_executed_plan_nodes


def test_means_are_exact_to_twelve_places_without_decimal_aggregation(spark):
    vectors = (
        (np.random.default_rng(3).normal(size=(12, 3)) * [1e-7, 1, 300])
        .astype(np.float32)
        .tolist()
    )
    # When scaled by 1e12, the sum of the last component across all twelve labels overflows a bigint.
    vectors = [[*vector, 900_000.5] for vector in vectors]
    labels = spark.createDataFrame(
        list(zip("abcdefghijkl", vectors)), "label string, features array<float>"
    )
    games = [(n, [*"abcdefghijkl"[:n], "unknown", None]) for n in range(13)]
    games = spark.createDataFrame(games, "item_id bigint, labels array<string>")
    embeddings_df = LabelEmbeddings(None, None, labels, 4).vectors_for(games)

    rounded = [
        [Decimal(repr(x)).quantize(Decimal("1e-12"), ROUND_HALF_UP) for x in column]
        for column in zip(*vectors)
    ]
    means = {
        n: [float(np.float32(float(sum(column[:n])) / max(n, 1))) for column in rounded]
        for n in range(13)
    }
    assert dict(embeddings_df.collect()) == means
    agg_schemas = [
        node.schema().catalogString()
        for node in get_executed_plan_nodes(embeddings_df)
        if node.nodeName().endswith("Aggregate")
    ]
    assert agg_schemas and not any("decimal" in schema for schema in agg_schemas)
