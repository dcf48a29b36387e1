"""A collaborative filtering model that also learns from genres and tags, so it can embed cold-start games.

Each label is trained as a pseudo-user who likes the games with that label (Singh and Gordon, "Relational Learning via
Collective Matrix Factorization", 2008). This moves games with shared labels closer together, especially those with few
likes. A label's vector is then the mean of its game vectors, and a game with no likes gets the mean of its label
vectors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.concurrency import run_concurrently
from playlens.models.embeddings import (
    to_item_embeddings,
    to_user_embeddings,
    to_factorization_config,
)
from playlens.operators.factorization import Training, factorize
from playlens.operators.joins import lookup_join
from playlens.sources.releases import DraftRelease
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables

# Pseudo-count of zero vectors included in each label's mean, which shrinks rare labels toward the origin.
PRIOR_GAMES = 2

# Id prefixes that prevent collisions between users and labels in the factorization.
_USER, _LABEL = "u", "l"

# Means use fixed point with 12 decimal places, split into two six-digit parts so their sums stay far from overflow.
_FIXED_POINT_BASE = 10**6


class LabelEmbeddings(NamedTuple):
    """A persisted label embedding model.

    ``users`` is ``(user_id, n_pairs, features)``, ``items`` has the equivalent schema, and ``labels`` is
    ``(label, n_games, features)``. A game with no pairs is *cold*, and its vector is derived from its labels alone.
    """

    users: DataFrame
    items: DataFrame
    labels: DataFrame
    dimensions: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEmbeddings:
        """Load the model that ``train`` saved under ``path``."""
        tables = Tables(spark, path)
        vector_dfs = [
            tables.read(f"{kind}_vectors") for kind in ("user", "item", "label")
        ]
        return cls(*vector_dfs, tables.release.notes["dimensions"])

    def vectors_for(self, games: DataFrame) -> DataFrame:
        """Return ``(item_id, features)`` for new games, given as ``(item_id, labels)``.

        Label order, duplicates and unknown labels are ignored. A game with no known labels scores 0 for every user.
        """
        return _embed_from_labels(games, self.labels, self.dimensions)


def train(
    pairs: DataFrame,
    games: DataFrame,
    draft: DraftRelease,
    training: Training = Training(),
) -> None:
    """Train on materialized, distinct ``(user_id, item_id)`` pairs and write vectors for all ``games`` to the draft.

    ``games`` is a materialized ``(item_id, labels)`` table that includes all liked games. Only labels of liked games
    are learned.
    """
    item_counts = materialize(
        pairs.groupBy("item_id").agg(F.count("*").alias("n_pairs"))
    )
    user_counts = materialize(
        pairs.groupBy("user_id").agg(F.count("*").alias("n_pairs"))
    )
    item_labels = _explode_labels(
        games.join(item_counts, "item_id", "left_semi")
    ).dropna()
    training_pairs = pairs.select(_prefixed_user_id(_USER, "user_id"), "item_id").union(
        item_labels.select(_prefixed_user_id(_LABEL, "label"), "item_id")
    )
    factors = factorize(
        materialize(training_pairs.toDF("user", "item")),
        to_factorization_config(training),
    )

    def build_user_vectors() -> DataFrame:
        user_vectors = user_counts.join(
            to_user_embeddings(factors["user"]),
            _prefixed_user_id(_USER, "user_id") == factors["user"]["user"],
        )
        return user_vectors.select("user_id", "n_pairs", "features")

    def store_labels_and_items() -> None:
        item_factors = item_counts.join(
            factors["item"].withColumnRenamed("item", "item_id"), "item_id"
        ).drop("n_partners")
        warm_items = materialize(
            to_item_embeddings(item_factors, F.col("n_pairs") / user_counts.count())
        )
        centroid = _fixed_point_mean(training.dimensions, F.count("*") + PRIOR_GAMES)
        labeled_items = item_labels.join(
            warm_items.select("item_id", _to_fixed_point()), "item_id"
        )
        label_centroids = labeled_items.groupBy("label").agg(
            F.count("*").alias("n_games"), centroid
        )
        label_vectors = draft.replace("label_vectors", lambda: label_centroids)
        cold_items = _embed_from_labels(
            games.join(item_counts, "item_id", "left_anti"),
            label_vectors,
            training.dimensions,
        )
        draft.replace(
            "item_vectors",
            lambda: warm_items.unionByName(
                cold_items.withColumn("n_pairs", F.lit(0).cast("bigint"))
            ),
        )

    run_concurrently(
        pairs.sparkSession,
        lambda: draft.replace("user_vectors", build_user_vectors),
        store_labels_and_items,
    )
    draft.notes["dimensions"] = training.dimensions


def _embed_from_labels(
    games: DataFrame, label_vectors: DataFrame, dimensions: int
) -> DataFrame:
    item_label_vectors = lookup_join(
        _explode_labels(games),
        label_vectors.select("label", _to_fixed_point()),
        "label",
        "left",
    )
    return item_label_vectors.groupBy("item_id").agg(
        _fixed_point_mean(dimensions, F.greatest(F.count("digits"), F.lit(1)))
    )


def _explode_labels(games: DataFrame) -> DataFrame:
    return games.select(
        "item_id", F.explode_outer(F.array_distinct("labels")).alias("label")
    )


def _prefixed_user_id(prefix: str, column_name: str) -> Column:
    return F.concat(F.lit(prefix), column_name)


def _to_fixed_point() -> Column:
    """Encode each value in ``features`` as a high and a low fixed-point integer.

    Rounding is expensive, so it is done before a join duplicates the vector.
    """
    scaled = F.transform(
        "features",
        lambda value: (value.cast("decimal(18, 12)") * _FIXED_POINT_BASE**2).cast(
            "bigint"
        ),
    )
    parts = F.transform(
        scaled,
        lambda n: F.array(
            F.call_function("div", n, F.lit(_FIXED_POINT_BASE)), n % _FIXED_POINT_BASE
        ),
    )
    return F.flatten(parts).alias("digits")


def _fixed_point_mean(dimensions: int, count: Column) -> Column:
    """Build an aggregate that sums the fixed-point ``digits`` and divides by ``count``.

    Integer sums are order-independent, so identical sets produce identical means.
    """
    part_sums = [
        F.sum(F.col("digits")[i]).cast("double") for i in range(2 * dimensions)
    ]
    sums = [
        (high * _FIXED_POINT_BASE + low) / _FIXED_POINT_BASE**2
        for high, low in zip(part_sums[::2], part_sums[1::2])
    ]
    return (
        F.array(*[F.coalesce(total, F.lit(0.0)) / count for total in sums])
        .cast("array<float>")
        .alias("features")
    )
