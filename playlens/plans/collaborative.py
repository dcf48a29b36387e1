"""Recommendations from learned vectors, and how good they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import collect_by_rank, null_to_empty_array
from playlens.models.embeddings import Embeddings
from playlens.operators.dense_search import (
    approximate_top_dot_products,
    top_dot_products,
)
from playlens.operators.joins import lookup_join
from playlens.operators.numbering import number_rows
from playlens.operators.prefilter import bloom_filter_rows
from playlens.operators.ranking import top_n
from playlens.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5
ACCURACY_DEPTHS = (1, 5, 10, 50, 100)
HOLDOUT_DEPTH = 10
HOLDOUT_MIN_ITEMS = 3


def recommend_from_similar_users(
    model: Embeddings, asking: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """For the known users among ``asking``, the ``k`` games liked by the users most like them.

    A game scores the best dot product between the user and anyone who liked it, the user included.
    """
    users = model.users.join(
        asking.select("user_id").distinct(), "user_id", "left_semi"
    )
    return _to_recommendations(
        top_dot_products(_to_queries(users), _entries(model.index), k)
    )


def approx_recommend_from_similar_users(
    model: Embeddings, recall: float, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """For all users, about that share of ``liked_by_similar_users``, and slightly worse games for the rest."""
    return _to_recommendations(
        approximate_top_dot_products(
            _to_queries(model.users), _entries(model.index), k, recall
        )
    )


def get_top_scoring_items(
    model: Embeddings, k: int, known: DataFrame | None = None
) -> DataFrame:
    """Every user's ``k`` games with the greatest dot product, apart from the distinct pairs in ``known``."""
    exclude = (
        None
        if known is None
        else known.select("user_id", "item_id").toDF("query", "entry")
    )
    return _to_recommendations(
        top_dot_products(
            _to_queries(model.users), _entries(model.items), k, exclude=exclude
        )
    )


def recommend_for_requested_users(
    requests: DataFrame, model: Embeddings, titles: DataFrame
) -> DataFrame:
    """Similar-user recommendations, named from ``(item_id, title)``, for the users whom the requests name."""
    recommended = materialize(
        recommend_from_similar_users(
            model, requests.select(F.col("argument").alias("user_id"))
        )
    )
    return lookup_join(recommended, titles, "item_id").select(
        "user_id", "rank", "item_id", "title", "score"
    )


def respond_with_recommendations(requests: DataFrame, titled: DataFrame) -> DataFrame:
    """Give each request the titles recommended to the user whom its argument names exactly."""
    lists = titled.groupBy(F.col("user_id").alias("argument")).agg(
        collect_by_rank("title").alias("titles")
    )
    return lookup_join(requests, lists, "argument", "left").select(
        "request_id",
        F.col("argument").alias("user_id"),
        F.col("titles").isNotNull().alias("found"),
        null_to_empty_array(F.col("titles")).alias("titles"),
    )


def topk_accuracy(
    model: Embeddings, pairs: DataFrame, depths: Sequence[int] = ACCURACY_DEPTHS
) -> DataFrame:
    """Per depth, the share of ``pairs`` whose game the model, or plain popularity, ranks that high."""
    ranked = get_top_scoring_items(model, max(depths)).select(
        "user_id", "item_id", "rank"
    )
    popular = top_n(
        model.items.select("item_id", "n_pairs"),
        [F.desc("n_pairs"), "item_id"],
        max(depths),
    )
    pair = ["user_id", "item_id"]
    liked = materialize(pairs.groupBy(*pair).count())
    # The planner takes all users' rankings to be no larger than their vectors, and would broadcast them.
    placed = liked.join(
        bloom_filter_rows(ranked, liked, pair).hint("merge"), pair, "left"
    )
    placed = lookup_join(
        placed,
        popular.select("item_id", F.col("rank").alias("popular_rank")),
        "item_id",
        "left",
    )
    by_depth = [
        F.struct(
            F.lit(depth).alias("k"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_pairs"),
            *[
                (
                    F.sum(F.when(F.col(rank) <= depth, F.col("count")).otherwise(0))
                    / F.sum("count")
                ).alias(name)
                for name, rank in (
                    ("accuracy", "rank"),
                    ("popular_accuracy", "popular_rank"),
                )
            ],
        )
        for depth in depths
    ]
    return placed.agg(F.array(*by_depth).alias("depths")).select(F.inline("depths"))


def hold_out_last(
    pairs: DataFrame, min_items: int = HOLDOUT_MIN_ITEMS
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct pairs into training pairs and the last liked game of each user with enough of them."""
    liked = materialize(
        pairs.groupBy("user_id", "item_id").agg(F.min("review_id").alias("liked_at"))
    )
    last = liked.groupBy("user_id").agg(
        F.max_by("item_id", "liked_at").alias("item_id"), F.count("*").alias("n_items")
    )
    held_out = materialize(last.filter(F.col("n_items") >= min_items).drop("n_items"))
    return (
        materialize(
            liked.join(held_out, ["user_id", "item_id"], "left_anti").drop("liked_at")
        ),
        held_out,
    )


def score_holdout(
    model: Embeddings, training: DataFrame, held_out: DataFrame, k: int = HOLDOUT_DEPTH
) -> DataFrame:
    """Whether the model's ``k`` new games for a user, and the ``k`` most popular new ones, hold the hidden game."""
    tested = model._replace(users=model.users.join(held_out, "user_id", "left_semi"))
    best = get_top_scoring_items(tested, k, training)
    lists = best.groupBy("user_id").agg(collect_by_rank("item_id").alias("recommended"))

    # A game's place among a user's candidates is its place among all games, less the user's own games ahead of it.
    places = number_rows(
        model.items.select("item_id", "n_pairs"),
        [F.desc("n_pairs"), "item_id"],
        "place",
    )
    places = materialize(places.drop("n_pairs"))
    hidden = materialize(lookup_join(held_out, places, "item_id", "left"))
    own = lookup_join(training, places, "item_id").select(
        "user_id", F.col("place").alias("own_place")
    )
    ahead = lookup_join(own, hidden, "user_id").groupBy("user_id")
    ahead = ahead.agg(
        F.count_if(F.col("own_place") < F.col("place")).alias("own_ahead")
    )

    recommended = null_to_empty_array(F.col("recommended"))
    return (
        hidden.join(ahead, "user_id", "left")
        .join(lists, "user_id", "left")
        .select(
            "user_id",
            F.col("item_id").alias("held_out_item"),
            recommended.alias("recommended"),
            F.array_contains(recommended, F.col("item_id")).alias("hit"),
            F.coalesce(F.col("place") - F.col("own_ahead") <= k, F.lit(False)).alias(
                "popular_hit"
            ),
        )
    )


def _to_queries(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").alias("query"), F.col("features").alias("vector")
    )


def _entries(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("item_id").alias("entry"), F.col("features").alias("vector")
    )


def _to_recommendations(hits: DataFrame) -> DataFrame:
    return hits.select(
        F.col("query").alias("user_id"),
        "rank",
        F.col("entry").alias("item_id"),
        "score",
    )
