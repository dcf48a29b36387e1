"""Review aggregates by posting year: top games by positive and negative votes, and sentiment counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.sentiment import is_labelled, sentiment_name
from playlens.functions.text import strip
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import keep_last, top_n_per_group
from playlens.sources.scratch import materialize

TOP_GAMES = 3


def count_votes(reviews: DataFrame) -> DataFrame:
    """Count reviews with a non-null user id by posting year, vote and game. Supports streaming input."""
    votes = reviews.select(
        F.year("posted").alias("year"), "recommend", "item_id", "user_id"
    )
    keys = ["year", "recommend", "item_id"]
    return (
        votes.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("user_id").alias("n_reviews"))
    )


def rank_votes(counts: DataFrame, n: int = TOP_GAMES) -> DataFrame:
    """Return the ``n`` most-reviewed games per year and vote, breaking ties by smallest id."""
    ranked = top_n_per_group(
        counts, ["year", "recommend"], [F.desc("n_reviews"), "item_id"], n, "position"
    )
    return ranked.select("year", "recommend", "position", "item_id", "n_reviews")


def top_games_by_year(
    reviews: DataFrame,
    games: DataFrame,
    recommend: bool,
    user_items: DataFrame | None = None,
    n: int = TOP_GAMES,
) -> DataFrame:
    """Return the top ``n`` games per year by number of reviews with the given ``recommend`` value.

    If ``user_items`` is given, a missing catalog title falls back to the game's minimum ``item_name`` in any library.
    """
    ranked = rank_votes(count_votes(reviews.filter(F.col("recommend") == recommend)), n)
    with_titles = ranked.join(
        games.select(F.col("id").alias("item_id"), "title"), "item_id", "left"
    )
    if user_items is not None:
        with_titles = materialize(with_titles)
        missing_title_ids = with_titles.filter(F.col("title").isNull()).select(
            "item_id"
        )
        item_names = user_items.select(F.col("id").alias("item_id"), "item_name")
        item_names = lookup_join(
            item_names, missing_title_ids, "item_id", "left_semi"
        ).distinct()
        fallback_names = item_names.groupBy("item_id").agg(
            F.min("item_name").alias("item_name")
        )
        with_titles = with_titles.join(fallback_names, "item_id", "left").withColumn(
            "title", F.coalesce("title", "item_name")
        )
    return with_titles.select(
        "year", "position", "item_id", strip(F.col("title")).alias("title"), "n_reviews"
    )


def sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Count dated, labelled reviews by posting year and sentiment label."""
    groups = reviews.filter(_is_dated_and_labelled()).groupBy(
        F.year("posted").alias("year"), "sentiment_analysis"
    )
    return groups.agg(F.count("*").alias("n_reviews"))


def sentiment_by_year(reviews: DataFrame) -> DataFrame:
    """Count reviews by posting year and sentiment label, including the label name."""
    return _with_sentiment_names(sentiment_counts(reviews))


def count_reviews_by_load(reviews: DataFrame) -> DataFrame:
    """Count reviews by ingestion year (``load_year``), posting year and sentiment label.

    ``n_added`` counts dated, labelled reviews and ``n_rows`` counts all reviews. ``last_arrival`` is the latest
    load timestamp as a string.
    """
    year_columns = [
        F.year("loaded_at").alias("load_year"),
        F.year("posted").alias("year"),
    ]
    return reviews.groupBy(*year_columns, "sentiment_analysis").agg(
        F.count_if(_is_dated_and_labelled()).alias("n_added"),
        F.count("*").alias("n_rows"),
        F.max("loaded_at").cast("string").alias("last_arrival"),
    )


def merge_into_ledger(new_counts: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Merge per-load counts into the ledger and recompute the running total ``n_reviews``."""
    keys = ["load_year", "year", "sentiment_analysis"]
    entries = (
        new_counts
        if ledger is None
        else new_counts.unionByName(ledger, allowMissingColumns=True)
    )
    merged = (
        entries.filter(F.col("n_added") > 0)
        .groupBy(*keys)
        .agg(F.sum("n_added").alias("n_added"))
    )
    return merged.withColumn(
        "n_reviews",
        F.sum("n_added").over(Window.partitionBy(*keys[1:]).orderBy("load_year")),
    )


def get_ledger_totals(ledger: DataFrame) -> DataFrame:
    """Return the ledger's latest running totals, equivalent to ``sentiment_by_year`` over the same reviews."""
    return _with_sentiment_names(
        keep_last(ledger, ["year", "sentiment_analysis"], ["load_year"])
    )


def _is_dated_and_labelled() -> Column:
    return F.col("posted").isNotNull() & is_labelled(F.col("sentiment_analysis"))


def _with_sentiment_names(counts: DataFrame) -> DataFrame:
    label_name = sentiment_name(F.col("sentiment_analysis")).alias("sentiment")
    return counts.select("year", "sentiment_analysis", label_name, "n_reviews")
