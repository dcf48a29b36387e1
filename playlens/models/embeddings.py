"""User and game embeddings whose dot product is high when the user likes the game.

All dimensions except the last are learned. The last is a popularity term: it adds the share of users who like a game
to its score, scaled by the norm of the user's vector. Without it, a game that almost everyone likes is rarely
recommended to users who have not discovered it yet.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.concurrency import map_concurrently, run_concurrently
from playlens.functions.arrays import l2_norm
from playlens.operators.factorization import Training, factorize, solve_users
from playlens.operators.joins import lookup_join, union_all
from playlens.operators.numbering import number_rows
from playlens.sources.releases import DraftRelease
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables

ENTITY_KINDS = ("user", "item")

# Keeps a user's popularity dimension small so that it has little effect on user-user similarity.
_POPULARITY_SCALE = 0.25

# Score boost for a game liked by all users, given a user vector of unit norm.
_POPULARITY_WEIGHT = 2


class Embeddings(NamedTuple):
    """A persisted embedding model.

    ``users`` is ``(user_id, n_pairs, features)`` and ``items`` has the equivalent schema. ``index`` is the retrieval
    index ``(user_id, item_id, features)``: each training pair joined with its user's vector.
    """

    users: DataFrame
    items: DataFrame
    index: DataFrame | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Embeddings:
        """Load the model that ``train`` saved under ``path``."""
        return cls.read(Tables(spark, path))

    @classmethod
    def read(cls, tables: Tables) -> Embeddings:
        """Read the model from the release that ``tables`` points to."""
        index = (
            tables.read("retrieval_index") if tables.has("retrieval_index") else None
        )
        return cls(tables.read("user_vectors"), tables.read("item_vectors"), index)


def union_embeddings(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a model's user and game embeddings into ``(kind, entity_id, n_pairs, features)``."""
    return union_all(
        vectors.select(
            F.lit(kind), F.col(f"{kind}_id").cast("string"), "n_pairs", "features"
        ).toDF("kind", "entity_id", "n_pairs", "features")
        for kind, vectors in zip(ENTITY_KINDS, (users, items))
    )


def store_vocabularies(
    pairs: DataFrame, write_table: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Write vocabularies of the distinct users and items in ``pairs``, each sorted and indexed from 1."""

    def store_vocabulary(kind: str) -> DataFrame:
        return write_table(
            f"{kind}_vocabulary",
            number_rows(_count_pairs(pairs, kind), [f"{kind}_id"], f"{kind}_index"),
        )

    return dict(
        zip(
            ENTITY_KINDS,
            map_concurrently(pairs.sparkSession, store_vocabulary, ENTITY_KINDS),
        )
    )


def encode(df: DataFrame, vocabularies: dict[str, DataFrame]) -> DataFrame:
    """Add ``user_index`` and ``item_index``, mapping out-of-vocabulary ids to 0."""
    for kind, vocabulary in vocabularies.items():
        index_lookup = vocabulary.select(f"{kind}_id", f"{kind}_index")
        df = lookup_join(df, index_lookup, f"{kind}_id", "left").fillna(
            {f"{kind}_index": 0}
        )
    return df


def train(
    pairs: DataFrame,
    draft: DraftRelease,
    training: Training = Training(),
    with_index: bool = True,
) -> None:
    """Train on a materialized ``(user_id, item_id)`` table and write all model tables to the draft release."""
    pairs = pairs.select("user_id", "item_id")
    vocabularies, factors = run_concurrently(
        pairs.sparkSession,
        lambda: store_vocabularies(
            pairs, lambda table_name, df: draft.replace(table_name, lambda: df)
        ),
        lambda: factorize(pairs.toDF(*ENTITY_KINDS), to_factorization_config(training)),
    )

    def store_users() -> None:
        users = draft.replace(
            "user_vectors",
            lambda: _named(
                to_user_embeddings(factors["user"]), vocabularies["user"], "user"
            ),
        )
        if with_index:
            draft.replace("retrieval_index", lambda: _index(pairs, users))

    def store_items() -> None:
        items = to_item_embeddings(
            factors["item"], F.col("n_partners") / vocabularies["user"].count()
        )
        draft.replace(
            "item_vectors", lambda: _named(items, vocabularies["item"], "item")
        )

    run_concurrently(pairs.sparkSession, store_users, store_items)


def fold_in(
    pairs: DataFrame, draft: DraftRelease, training: Training = Training()
) -> DataFrame:
    """Solve for the users in a materialized ``(user_id, item_id)`` table, holding the draft's item vectors fixed.

    ``pairs`` must contain every pair for its users. Only pairs with known games affect a vector, but the retrieval
    index includes the others too. The users are upserted into the vocabulary, vector and index tables, and new users
    are numbered after all existing ones. Returns the new vectors.
    """
    pairs = pairs.select("user_id", "item_id")
    item_vectors = draft.read("item_vectors")
    existing_users = draft.read("user_vocabulary")
    known_item_pairs = materialize(
        lookup_join(
            pairs, item_vectors.select("item_id"), "item_id", "left_semi"
        ).select(pairs.columns)
    )
    counts = materialize(
        _count_pairs(known_item_pairs, "user").join(
            existing_users.drop("n_pairs"), "user_id", "left"
        )
    )
    new_users = number_rows(
        counts.filter(F.col("user_index").isNull()).drop("user_index"),
        ["user_id"],
        "user_index",
    )
    vocabulary = counts.dropna().union(
        new_users.withColumn("user_index", F.col("user_index") + existing_users.count())
    )

    item_factors = item_vectors.select(
        "item_id", F.slice("features", 1, training.dimensions - 1)
    ).toDF("item", "features")
    user_factors = solve_users(
        known_item_pairs.toDF(*ENTITY_KINDS),
        item_factors,
        to_factorization_config(training),
    )
    users = materialize(_named(to_user_embeddings(user_factors), counts, "user"))
    updates = {
        "user_vocabulary": vocabulary,
        "user_vectors": users,
        "retrieval_index": _index(pairs, users),
    }

    def upsert_table(table_name: str) -> None:
        unchanged_rows = lookup_join(
            draft.read(table_name), counts.select("user_id"), "user_id", "left_anti"
        )
        draft.replace(
            table_name, lambda: unchanged_rows.unionByName(updates[table_name])
        )

    map_concurrently(pairs.sparkSession, upsert_table, updates)
    return users


def to_factorization_config(training: Training) -> Training:
    """Return the factorization config, which excludes the last (popularity) dimension."""
    return training._replace(dimensions=training.dimensions - 1)


def to_user_embeddings(factors: DataFrame) -> DataFrame:
    """Append the popularity dimension to the learned user ``features``."""
    return _append_feature(factors, _POPULARITY_SCALE * l2_norm(F.col("features")))


def to_item_embeddings(factors: DataFrame, share_of_users: Column) -> DataFrame:
    """Append the popularity dimension to the learned game ``features``, given the share of users who like each game."""
    return _append_feature(
        factors, share_of_users * _POPULARITY_WEIGHT / _POPULARITY_SCALE
    )


def _count_pairs(pairs: DataFrame, kind: str) -> DataFrame:
    return pairs.groupBy(f"{kind}_id").agg(F.count("*").alias("n_pairs"))


def _named(vectors: DataFrame, counts: DataFrame, kind: str) -> DataFrame:
    return counts.join(vectors, F.col(f"{kind}_id") == vectors[kind]).select(
        f"{kind}_id", "n_pairs", "features"
    )


def _index(pairs: DataFrame, users: DataFrame) -> DataFrame:
    return lookup_join(pairs, users.drop("n_pairs"), "user_id")


def _append_feature(vectors: DataFrame, feature: Column) -> DataFrame:
    return vectors.withColumn(
        "features", F.array_append("features", feature.cast("float"))
    )
