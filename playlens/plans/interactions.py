"""Join reviews with game metadata to build the interactions used by both recommenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import merge_labels
from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.sentiment import POSITIVE
from playlens.functions.urls import PAGE_PREFIX
from playlens.operators.joins import lookup_join
from playlens.plans import catalog, pages

_DESCRIPTION_COLUMNS = ("title", "genres", "tags", "price", "developer")


def describe_games(
    reviews: DataFrame,
    games: DataFrame,
    store_pages: DataFrame,
    page_prefix: str = PAGE_PREFIX,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Return ``(item_id, title, price, developer, labels)`` for every game with a title, a developer and labels.

    Catalog games use only their catalog row. Reviewed games missing from the catalog use their store page.
    """
    id_in_url = F.substr("url", F.lit(len(page_prefix) + 1)).try_cast("bigint")
    # Orphan game URLs end with the game id. Filtering on this at the scan keeps all other pages out of the shuffle.
    candidates = store_pages.filter(
        F.col("url").startswith(page_prefix) & id_in_url.isNotNull()
    )
    orphan_games = pages.page_attributes(
        candidates,
        catalog.find_orphan_games(reviews, games, page_prefix),
        price_divisor,
    )
    catalog_games = games.select(F.col("id").alias("item_id"), *_DESCRIPTION_COLUMNS)
    labels = merge_labels(F.col("genres"), F.col("tags"))
    return (
        catalog_games.unionByName(
            orphan_games.select(id_in_url.alias("item_id"), *_DESCRIPTION_COLUMNS)
        )
        .dropna(subset=["title", "developer"])
        .dropna(subset=["genres", "tags"], how="all")
        .fillna({"price": 0.0})
        .select("item_id", "title", "price", "developer", labels.alias("labels"))
    )


def interactions(reviews: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Join each review to its game's description, dropping reviews with no match."""
    review_sentiments = reviews.select(
        "review_id", "user_id", "item_id", "sentiment_analysis"
    )
    return lookup_join(review_sentiments, descriptions, "item_id").select(
        "review_id",
        "user_id",
        "title",
        "item_id",
        "price",
        "developer",
        "labels",
        "sentiment_analysis",
    )


def find_changed_descriptions(
    reviews: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the ``item_id`` of each reviewed game whose description was added, removed or updated."""
    before, after = (
        df.select("item_id", F.struct("*").alias(name))
        for name, df in dict(old=old, new=new).items()
    )
    changed = before.join(after, "item_id", "full").filter("old IS DISTINCT FROM new")
    return reviews.select("item_id").distinct().join(changed, "item_id", "left_semi")


def get_first_interactions(reviews: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return each reviewed game's description and first ``review_id``, pre-aggregating to avoid joining every review."""
    return (
        reviews.groupBy("item_id")
        .agg(F.min("review_id").alias("review_id"))
        .join(descriptions, "item_id")
    )


def is_liked() -> Column:
    """Return a condition for reviews with positive sentiment and a non-null user. The ``recommend`` vote is ignored."""
    return (F.col("sentiment_analysis") == POSITIVE) & F.col("user_id").isNotNull()


def get_positive_pairs(interactions_df: DataFrame) -> DataFrame:
    """Return the interactions in which a user liked a game. ``candidate`` concatenates the title and labels."""
    candidate = F.concat("title", F.lit(", "), F.array_join("labels", ", "))
    return interactions_df.filter(is_liked()).select(
        "review_id", "user_id", "item_id", "title", candidate.alias("candidate")
    )


def reviews_with_titles(reviews: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return one row per review, with the title of the matching user-game interaction.

    The title depends only on the game, so the join key is just ``item_id``. Reviews without a user get a null title.
    """
    votes = reviews.select(
        "review_id", "user_id", "posted", "item_id", "recommend", "sentiment_analysis"
    )
    joined = lookup_join(
        votes, descriptions.select("item_id", "title"), "item_id", "left"
    )
    title = F.when(F.col("user_id").isNotNull(), F.col("title")).alias("title")
    return joined.select(
        "review_id",
        "user_id",
        "posted",
        "item_id",
        title,
        "recommend",
        "sentiment_analysis",
    )
