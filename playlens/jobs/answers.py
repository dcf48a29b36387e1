"""Jobs that precompute answers to the genre and year queries and serve requests from them.

Answer tables are versioned, so readers see the previous version until the new one is fully written.
"""

from __future__ import annotations

from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession

from playlens.concurrency import map_concurrently
from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.urls import PAGE_PREFIX
from playlens.jobs import inputs
from playlens.plans import answers, interactions, playtime, yearly
from playlens.plans.answers import ANSWER_SPECS
from playlens.sources.releases import DraftRelease
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables


@short_lived()
def genre_playtime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table for the genre queries: one row per owned game and genre, with year and playtime."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    return out.write(
        "genre_playtime",
        playtime.genre_playtime(data.read("user_items"), data.read("games")),
    )


def playtime_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum playtime by genre and release year, the basis for each genre's peak year."""
    data = Tables(spark, data_dir)
    return playtime.playtime_by_genre_year(
        playtime.playtime_by_game(data.read("user_items")), data.read("games")
    )


def playtime_by_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum playtime by user, genre and release year."""
    data = Tables(spark, data_dir)
    return playtime.playtime_by_user_genre(data.read("user_items"), data.read("games"))


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by posting year, vote and game for the yearly rankings."""
    return yearly.count_votes(Tables(spark, data_dir).read("reviews"))


def peak_year_by_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the release year with the highest total playtime for each genre."""
    return _store_answer(
        Tables(spark, data_dir), Tables.for_output(spark, out_dir), "peak_year_by_genre"
    )


def top_user_by_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each genre's top user by total playtime, with their playtime per release year."""
    return _store_answer(
        Tables(spark, data_dir), Tables.for_output(spark, out_dir), "top_user_by_genre"
    )


def most_recommended_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top three games by "recommended" review count for each posting year."""
    return _store_answer(
        Tables(spark, data_dir),
        Tables.for_output(spark, out_dir),
        "most_recommended_by_year",
    )


def least_recommended_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top three games by "not recommended" count per posting year; titles fall back to user libraries."""
    return _store_answer(
        Tables(spark, data_dir),
        Tables.for_output(spark, out_dir),
        "least_recommended_by_year",
    )


def sentiment_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of negative, neutral and positive reviews per posting year."""
    return _store_answer(
        Tables(spark, data_dir), Tables.for_output(spark, out_dir), "sentiment_by_year"
    )


@short_lived()
def build_interactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_prefix: str = PAGE_PREFIX,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Write the recommenders' input: reviews enriched with the game's title, price, developer and labels."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    interactions_df = interactions.interactions(
        data.read("reviews"),
        inputs.read_game_metadata(data, page_prefix, price_divisor),
    )
    return out.versioned("interactions").replace(interactions_df)


def build_answer_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_prefix: str = PAGE_PREFIX,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Validate the inputs, write the five answer tables and the interactions, and return the union of the answers."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    for name in ("games", "user_items", "store_pages"):
        data.check(name)
    data.check(
        "reviews",
        "review_id",
        "user_id",
        "posted",
        "item_id",
        "recommend",
        "sentiment_analysis",
    )
    write_actions = [
        lambda: store_answers(data, out),
        lambda: build_interactions(
            spark,
            data_dir,
            out.root,
            page_prefix=page_prefix,
            price_divisor=price_divisor,
        ),
    ]
    answers_df, _ = map_concurrently(spark, lambda action: action(), write_actions)
    return answers_df


def answer_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five answer tables and join each logged genre or year request to its nested response."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    requests_df = answers.select_distinct_requests(
        data.read("api_requests").drop("requested_at"), ANSWER_SPECS
    )
    return answers.attach_responses(
        requests_df, answers.responses(store_answers(data, out))
    ).drop("argument")


def store_answers(data: Tables, out: Tables) -> DataFrame:
    """Write all five answer tables, read them back, and return their union in a common schema."""
    answer_dfs = map_concurrently(
        data.spark, lambda name: _store_answer(data, out, name), ANSWER_SPECS
    )
    return answers.union_answers(dict(zip(ANSWER_SPECS, answer_dfs)))


def stage_answers(
    draft: DraftRelease,
    read_table: Callable[[str], DataFrame],
    stale: Container[str] = ANSWER_SPECS,
) -> DataFrame:
    """Rebuild the ``stale`` answer tables in a draft release, read all five back, and return their union."""

    def stage_table(name: str) -> DataFrame:
        return (
            draft.replace(name, lambda: ANSWER_SPECS[name].build(read_table))
            if name in stale
            else draft.read(name)
        )

    return answers.union_answers(
        dict(
            zip(
                ANSWER_SPECS,
                map_concurrently(draft.release.spark, stage_table, ANSWER_SPECS),
            )
        )
    )


@short_lived()
def _store_answer(data: Tables, out: Tables, name: str) -> DataFrame:
    return out.versioned(name).replace(ANSWER_SPECS[name].build(data.read))
