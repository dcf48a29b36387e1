"""Recommendations and metrics based on the stored neighbor lists ``(item_id, rank, neighbor_id, title, score)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import collect_by_rank, null_to_empty_array
from playlens.functions.numbers import parse_id
from playlens.functions.text import lookup_key, strip
from playlens.operators.joins import lookup_join
from playlens.operators.numbering import number_rows
from playlens.operators.ranking import keep_first, top_n_groups, top_n_per_group
from playlens.operators.sparse_search import DECIMALS
from playlens.sources.scratch import materialize

# PageRank parameters: the probability of following another recommendation, and the number of iterations.
DAMPING_FACTOR = 0.85
EXPOSURE_ITERATIONS = 20

_CHECKPOINT_INTERVAL = 5


def respond_with_similar_items(
    requests: DataFrame, corpus: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Resolve each request's argument by game id, falling back to title, and return that game's neighbor titles."""
    neighbor_titles = neighbors.groupBy("item_id").agg(
        collect_by_rank("title").alias("titles")
    )
    game = F.struct("item_id", null_to_empty_array(F.col("titles")).alias("titles"))
    games = corpus.join(neighbor_titles, "item_id", "left")
    games = materialize(
        games.select(
            lookup_key(F.col("title")).alias("key"),
            "first_review_id",
            game.alias("game"),
        )
    )
    by_id = games.select(
        F.col("game.item_id").alias("id"), F.col("game").alias("by_id")
    )
    by_title = keep_first(games, ["key"], ["first_review_id"]).select(
        "key", F.col("game").alias("by_title")
    )

    argument = F.col("argument")
    request_keys = requests.select(
        "request_id",
        parse_id(strip(argument)).alias("id"),
        lookup_key(argument).alias("key"),
    )
    matched = lookup_join(
        lookup_join(request_keys, by_id, "id", "left"), by_title, "key", "left"
    )
    matched_by = (
        F.when(F.col("by_id").isNotNull(), "id")
        .when(F.col("by_title").isNotNull(), "title")
        .otherwise("none")
    )
    matched_game = F.coalesce("by_id", "by_title")
    return matched.select(
        "request_id",
        matched_by.alias("matched_by"),
        matched_game["item_id"].alias("item_id"),
        null_to_empty_array(matched_game["titles"]).alias("titles"),
    )


def recommend_from_liked_items(
    pairs: DataFrame, reviews: DataFrame, neighbors: DataFrame, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` unreviewed games, ranked by total similarity to the games they liked."""
    likes = pairs.select("user_id", "item_id").distinct()
    candidates = lookup_join(
        likes, neighbors.select("item_id", "neighbor_id", "score"), "item_id"
    )
    candidate_scores = candidates.groupBy(
        "user_id", F.col("neighbor_id").alias("item_id")
    ).agg(F.sum("score").alias("score"), F.count("*").cast("int").alias("n_sources"))
    unreviewed = candidate_scores.join(
        reviews.select("user_id", "item_id").distinct(),
        ["user_id", "item_id"],
        "left_anti",
    )
    top_k = top_n_per_group(
        unreviewed, ["user_id"], [F.round("score", DECIMALS).desc(), "item_id"], k
    )
    return top_k.select("user_id", "rank", "item_id", "score", "n_sources")


def exposure(
    corpus: DataFrame, neighbors: DataFrame, iterations: int = EXPOSURE_ITERATIONS
) -> DataFrame:
    """Compute each game's PageRank (``exposure``) and in-degree (``n_listed``) in the neighbor graph.

    Similarity is symmetric, so dangling nodes (games without neighbors) have no incoming edges either. They all
    have just the base rank that every game receives, so the mass they redistribute can be computed without a scan.
    """
    n_items = corpus.count()
    n_dangling = n_items - neighbors.filter(F.col("rank") == 1).count()
    edge_weight = 1 / F.count("*").over(Window.partitionBy("item_id"))
    # Zero-weight self-loops keep games without incoming edges in the result.
    self_loops = corpus.select(
        "item_id", F.col("item_id").alias("neighbor_id"), F.lit(0.0).alias("share")
    )
    edges = materialize(
        neighbors.select(
            "item_id", "neighbor_id", edge_weight.alias("share")
        ).unionByName(self_loops)
    )

    base_rank = 1 / max(n_items, 1)
    ranks = corpus.select("item_id", F.lit(base_rank).alias("exposure"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        base_rank = (
            1 - DAMPING_FACTOR + DAMPING_FACTOR * n_dangling * base_rank
        ) / max(n_items, 1)
        contributions = edges.join(ranks, "item_id").groupBy(
            F.col("neighbor_id").alias("item_id")
        )
        ranks = contributions.agg(
            F.count_if(F.col("share") > 0).alias("n_listed"),
            (
                base_rank + DAMPING_FACTOR * F.sum(F.col("share") * F.col("exposure"))
            ).alias("exposure"),
        )
    return ranks


def get_likes(pairs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, item_id)`` pairs for corpus games, with the first review id as ``liked_at``."""
    likes = pairs.groupBy("user_id", "item_id").agg(
        F.min("review_id").alias("liked_at")
    )
    return lookup_join(likes, corpus.select("item_id"), "item_id", "left_semi")


def count_like_transitions(likes: DataFrame) -> DataFrame:
    """Count the users who liked one game directly after another, as ``(item_id, neighbor_id, count)``.

    Likes are numbered across range partitions and self-joined, so no task has to hold a user's entire history.
    """
    numbered = materialize(
        number_rows(likes, ["user_id", "liked_at"], "place").drop("liked_at")
    )
    next_likes = numbered.select(
        "user_id",
        (F.col("place") - 1).alias("place"),
        F.col("item_id").alias("neighbor_id"),
    )
    return (
        numbered.join(next_likes, ["user_id", "place"])
        .groupBy("item_id", "neighbor_id")
        .count()
    )


def build_popularity_baseline(
    likes: DataFrame, corpus: DataFrame, k: int = 5
) -> DataFrame:
    """Pair each game in the corpus with the ``k`` most-liked other games."""
    top_items = top_n_groups(
        likes, ["item_id"], F.count("*").alias("n_likes"), k + 1
    ).collect()
    ranked_ids = F.lit([row.item_id for row in sorted(top_items)]).cast("array<bigint>")
    neighbor_ids = F.slice(F.array_remove(ranked_ids, F.col("item_id")), 1, k)
    return corpus.select("item_id", F.explode(neighbor_ids).alias("neighbor_id"))


def hit_rate(transitions: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one row with total and predicted transition counts, the hit rate and the distinct neighbor count."""
    predictions = neighbors.select("item_id", "neighbor_id", F.lit(True).alias("hit"))
    n_steps, n_hits = (
        F.coalesce(F.sum(column), F.lit(0))
        for column in ("count", F.when(F.col("hit"), F.col("count")))
    )
    totals = transitions.join(predictions, ["item_id", "neighbor_id"], "left").agg(
        n_steps.alias("n_steps"),
        n_hits.alias("n_hits"),
        F.try_divide(n_hits, n_steps).alias("hit_rate"),
    )
    return totals.withColumn(
        "n_listed", neighbors.agg(F.count_distinct("neighbor_id")).scalar()
    )
