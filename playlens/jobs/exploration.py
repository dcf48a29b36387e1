"""The exploratory report on catalog, reviews and libraries: each section alone, or all of them stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.concurrency import map_concurrently
from playlens.jobs import inputs
from playlens.operators.joins import union_all
from playlens.operators.numbering import number_rows
from playlens.plans import exploration, interactions, libraries, playtime, words
from playlens.sources.scratch import materialize, short_lived
from playlens.sources.tables import Tables

PREVIEW_ROWS = 5


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and filled values of every column of the three stored tables."""
    data = Tables(spark, data_dir)
    return union_all(
        exploration.profile_columns(name, data.read(name))
        for name in ("games", "reviews", "user_items")
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's price distribution: count, mean, spread, quartiles and skewness."""
    return exploration.price_summary(Tables(spark, data_dir).read("games"))


def price_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price and number of priced games per genre."""
    return exploration.price_by_genre(Tables(spark, data_dir).read("games"))


def price_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price and number of priced games per label, genres and tags merged."""
    return exploration.price_by_label(Tables(spark, data_dir).read("games"))


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 labels with the most priced games."""
    return exploration.top_labels(Tables(spark, data_dir).read("games"))


def label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of all games that carries each label, marking those above one percent."""
    return exploration.label_share(Tables(spark, data_dir).read("games"))


def keep_significant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game's merged labels, with and without the rare ones."""
    return exploration.keep_significant_labels(Tables(spark, data_dir).read("games"))


def top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten developers with the most games."""
    return exploration.top_developers(Tables(spark, data_dir).read("games"))


def reviews_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review once, with its game's title."""
    return inputs.read_reviews_with_titles(Tables(spark, data_dir))


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five reviews with their titles. Only their games are looked up."""
    data = Tables(spark, data_dir)
    first = data.read("reviews").orderBy("review_id").limit(PREVIEW_ROWS)
    described = interactions.describe_games(
        first, data.read("games"), data.read("store_pages")
    )
    return interactions.reviews_with_titles(first, described)


def review_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each vote and each sentiment label occurs."""
    reviews = Tables(spark, data_dir).read("reviews")
    return exploration.value_counts(
        reviews, ["recommend", "sentiment_analysis"], into="n_reviews"
    )


def recommend_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The writers' votes against the sentiment labels, to judge the labels."""
    return exploration.recommend_sentiment_crosstab(
        Tables(spark, data_dir).read("reviews")
    )


def top_title_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest groups of reviews by title and vote."""
    return exploration.top_title_votes(
        inputs.read_reviews_with_titles(Tables(spark, data_dir))
    )


def top_titles_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles with the most positive reviews, and the ten with the most negative ones."""
    return exploration.top_titles_by_sentiment(
        inputs.read_reviews_with_titles(Tables(spark, data_dir))
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent review words with their weights in a word cloud."""
    data = Tables(spark, data_dir)
    return words.word_frequencies(data.read("reviews"), inputs.stop_words(data))


def bigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent pairs of adjacent review words, marking doubled words."""
    data = Tables(spark, data_dir)
    return words.bigram_frequencies(data.read("reviews"), inputs.stop_words(data))


@short_lived()
def review_collocations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_score: float = words.PHRASE_SCORE_THRESHOLD,
) -> DataFrame:
    """Find the reviews' phrases by collocation score, and give each its place in a cloud of phrases and words.

    Stores all ``phrases``, ranked by score, and the 200 weighted terms of the ``word_cloud``.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    word_counts, pair_counts = words.count_words_and_pairs(
        data.read("reviews"), inputs.stop_words(data)
    )
    found = materialize(words.phrases(word_counts, pair_counts, min_score))
    ranked = out.write(
        "phrases", number_rows(found, [F.desc("score"), "word1", "word2"], "rank")
    )
    places = out.write("word_cloud", words.word_cloud(word_counts, found)).select(
        "term", "rank"
    )
    in_cloud = F.concat_ws(" ", "word1", "word2") == F.col("term")
    return (
        ranked.drop("rank")
        .join(F.broadcast(places.toDF("term", "cloud_rank")), in_cloud, "left")
        .drop("term")
    )


def doubled_word_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews that repeat a word, which a word cloud shows as spam."""
    return words.find_repeated_word_reviews(Tables(spark, data_dir).read("reviews"))


def preview_user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five library rows by user and game."""
    order = [
        F.asc_nulls_last(name)
        for name in ("user_id", "id", "item_name", "playtime_forever")
    ]
    return (
        Tables(spark, data_dir).read("user_items").orderBy(*order).limit(PREVIEW_ROWS)
    )


def engaged_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = libraries.ENGAGED_PLAYTIME_THRESHOLD,
) -> DataFrame:
    """The library rows whose playtime shows real interest in the game."""
    return libraries.engaged_plays(
        Tables(spark, data_dir).read("user_items"), threshold
    )


def top_games_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played games, by their name in libraries."""
    return exploration.top_games_by_playtime(Tables(spark, data_dir).read("user_items"))


def top_users_by_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the largest libraries."""
    return exploration.get_top_users(Tables(spark, data_dir).read("user_items"))


def top_engaged_users(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = libraries.ENGAGED_PLAYTIME_THRESHOLD,
) -> DataFrame:
    """The ten users with the most games played above the engagement threshold."""
    return exploration.get_top_users(
        engaged_plays(spark, data_dir, threshold=threshold)
    )


def game_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per catalogued game: owners, playtime, votes, and labels that contradict the votes."""
    data = Tables(spark, data_dir)
    return exploration.game_scorecard(
        data.read("games"), data.read("user_items"), data.read("reviews")
    )


def approx_players_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of how many different users own, and how many really play, each genre."""
    data = Tables(spark, data_dir)
    return playtime.approx_players_by_genre(data.read("user_items"), data.read("games"))


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of every game's median and upper playtimes, to judge the engagement threshold."""
    return playtime.approx_playtime_quantiles(
        Tables(spark, data_dir).read("user_items")
    )


REPORT_SECTIONS = (
    profile_columns,
    price_summary,
    price_by_genre,
    price_by_label,
    top_labels,
    label_share,
    top_developers,
    review_value_counts,
    top_title_votes,
    top_titles_by_sentiment,
    recommend_sentiment_crosstab,
    word_frequencies,
    top_games_by_playtime,
    top_users_by_library,
    top_engaged_users,
)


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every section of the report as a table of its name, and return the number of rows in each."""
    out = Tables.for_output(spark, out_dir)

    def store(section: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        stored = out.write(section.__name__, section(spark, data_dir))
        return stored.agg(
            F.lit(section.__name__).alias("section"), F.count("*").alias("n_rows")
        )

    return union_all(map_concurrently(spark, store, REPORT_SECTIONS))
