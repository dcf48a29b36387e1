"""Descriptive statistics for the catalog, reviews and user libraries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import merge_labels, null_to_empty_array
from playlens.functions.numbers import nan_to_null, sample_skewness
from playlens.functions.sentiment import (
    CODES,
    CLASS_NAMES,
    NEGATIVE,
    POSITIVE,
    is_labelled,
)
from playlens.operators.joins import lookup_join
from playlens.operators.quantiles import exact_quantiles
from playlens.operators.ranking import top_n_groups, top_n_per_group
from playlens.plans.libraries import is_engaged

# A label is significant if it appears on strictly more than this fraction of all games.
SIGNIFICANT_SHARE = 0.01


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count in a single scan. NaN counts as null."""
    column_profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(
                nan_to_null(F.col(column))
                if data_type in ("float", "double")
                else column
            ).alias("n_non_null"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def value_counts(df: DataFrame, columns: Sequence[str], into: str) -> DataFrame:
    """Count each non-null value of the given categorical columns and rank by frequency within each column."""
    string_df = df.select([F.col(name).cast("string") for name in columns])
    values = string_df.unpivot([], list(columns), "column_name", "value").dropna()
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias(into))
    frequency_window = Window.partitionBy("column_name").orderBy(F.desc(into), "value")
    return counts.withColumn("rank", F.row_number().over(frequency_window))


def price_summary(games: DataFrame) -> DataFrame:
    """Summarize non-null prices in one row: count, mean, standard deviation, min, exact quartiles, max and skewness."""
    prices = games.select("price").dropna()
    quartiles = exact_quantiles(
        prices, [], "price", {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )
    stats = prices.agg(
        F.count("*").alias("n"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        sample_skewness(F.col("price")).alias("skew"),
    )
    summary = stats.withColumn("quartiles", quartiles.select(F.struct("*")).scalar())
    return summary.select(
        "n", "mean", "std", "min_price", "quartiles.*", "max_price", "skew"
    )


def price_by_genre(games: DataFrame) -> DataFrame:
    """Return the median price and number of priced games per genre."""
    return _compute_median_prices(
        games.select(F.explode("genres").alias("genre"), "price"), "genre"
    )


def price_by_label(games: DataFrame) -> DataFrame:
    """Return the median price and number of priced games per label (genres and tags combined)."""
    return _compute_median_prices(
        games.select(F.explode(_merged_labels()).alias("label"), "price"), "label"
    )


def top_labels(games: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` labels by number of priced games."""
    return top_n_groups(
        games.select(F.explode(_merged_labels()).alias("label"), "price"),
        ["label"],
        _count_priced_games(),
        n,
    )


def label_share(games: DataFrame, threshold: float = SIGNIFICANT_SHARE) -> DataFrame:
    """Return the fraction of games with each label. The denominator includes unlabelled games."""
    counts = (
        games.select(F.explode(_merged_labels()).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("n_games"))
    )
    shares = counts.withColumn(
        "share", F.col("n_games") / games.agg(F.count("*")).scalar()
    )
    return shares.withColumn("significant", F.col("share") > threshold)


def keep_significant_labels(
    games: DataFrame, threshold: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return each game's sorted ``labels``, plus ``significant_labels`` with the rare labels removed."""
    significant = (
        label_share(games, threshold)
        .filter("significant")
        .select("label", "significant")
    )
    game_labels = lookup_join(
        games.select("id", F.explode_outer(_merged_labels()).alias("label")),
        significant,
        "label",
        "left",
    )
    return game_labels.groupBy("id").agg(
        F.sort_array(F.collect_list("label")).alias("labels"),
        F.sort_array(
            F.collect_list(F.when(F.col("significant"), F.col("label")))
        ).alias("significant_labels"),
    )


def top_developers(games: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` developers by number of games."""
    return top_n_groups(games, ["developer"], F.count("*").alias("n_games"), n)


def top_games_by_playtime(user_items: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games by total playtime, grouped by their library ``item_name``."""
    playtime = F.coalesce(F.sum("playtime_forever"), F.lit(0))
    return top_n_groups(user_items, ["item_name"], playtime.alias("playtime"), n)


def get_top_users(user_items: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by row count in ``user_items``."""
    return top_n_groups(user_items, ["user_id"], F.count("*").alias("n_items"), n)


def recommend_sentiment_crosstab(reviews: DataFrame) -> DataFrame:
    """Cross-tabulate review counts by ``recommend`` vote and sentiment. Empty cells are null."""
    sentiment = F.col("sentiment_analysis")
    counts = [
        F.sum(F.when(sentiment == code, 1)).alias(f"n_{name.lower()}")
        for code, name in zip(CODES, CLASS_NAMES)
    ]
    return (
        reviews.filter(F.col("recommend").isNotNull() & is_labelled(sentiment))
        .groupBy("recommend")
        .agg(*counts)
    )


def top_title_votes(reviews_with_titles: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` ``(title, recommend)`` groups by review count. A title can appear once per vote value."""
    return top_n_groups(
        reviews_with_titles, ["title", "recommend"], F.count("*").alias("n_reviews"), n
    )


def top_titles_by_sentiment(reviews_with_titles: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles by review count, separately for positive and negative sentiment."""
    filtered = reviews_with_titles.filter(
        F.col("title").isNotNull()
        & F.col("sentiment_analysis").isin(NEGATIVE, POSITIVE)
    )
    counts = filtered.groupBy("sentiment_analysis", "title").agg(
        F.count("*").alias("n_reviews")
    )
    ranked = top_n_per_group(
        counts, ["sentiment_analysis"], [F.desc("n_reviews"), "title"], n
    )
    return ranked.select("sentiment_analysis", "rank", "title", "n_reviews")


def game_scorecard(
    games: DataFrame, user_items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize owners, playtime, votes and sentiment/vote mismatches for each catalog game.

    Owners are counted by pre-aggregating on game and user, which avoids data skew from popular games.
    """
    owner_playtime = user_items.groupBy("id", "user_id").agg(
        F.sum("playtime_forever").alias("playtime"),
        F.max("playtime_forever").alias("longest"),
    )
    play_stats = owner_playtime.groupBy("id").agg(
        F.count("user_id").alias("n_owners"),
        F.count(F.when(is_engaged(F.col("longest")), F.col("user_id"))).alias(
            "n_engaged"
        ),
        F.sum("playtime").alias("playtime"),
    )
    sentiment = F.col("sentiment_analysis")
    is_recommended = F.col("recommend")
    review_stats = reviews.groupBy(F.col("item_id").alias("id")).agg(
        F.count("*").alias("n_reviews"),
        F.avg(is_recommended.cast("int")).alias("recommend_share"),
        F.count_if((sentiment == POSITIVE) & ~is_recommended).alias("n_false_positive"),
        F.count_if((sentiment == NEGATIVE) & is_recommended).alias("n_false_negative"),
    )
    scorecard = (
        games.select("id", "title")
        .join(play_stats, "id", "left")
        .join(review_stats, "id", "left")
    )
    zero_fill_columns = (
        "n_owners",
        "n_engaged",
        "playtime",
        "n_reviews",
        "n_false_positive",
        "n_false_negative",
    )
    return scorecard.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in zero_fill_columns}
    )


def _merged_labels() -> Column:
    return null_to_empty_array(merge_labels(F.col("genres"), F.col("tags")))


def _count_priced_games() -> Column:
    return F.count(nan_to_null(F.col("price"))).alias("total_games")


def _compute_median_prices(prices: DataFrame, group_key: str) -> DataFrame:
    totals = (
        prices.dropna(subset=group_key).groupBy(group_key).agg(_count_priced_games())
    )
    medians = exact_quantiles(prices, [group_key], "price", {"median_price": 0.5})
    return totals.join(medians, group_key, "left").select(
        group_key, "median_price", "total_games"
    )
