"""Playtime by genre. Each genre of a game is credited with the game's full playtime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import strip
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import keep_first
from playlens.operators.sizing import repartition_by_row_count
from playlens.plans.libraries import is_engaged
from playlens.sources.scratch import materialize

# The fact table is partitioned by these columns.
PARTITION_COLUMNS = ("genre", "year")

# Target number of library rows per task when aggregating playtime by user.
LIBRARY_ROWS_PER_TASK = 250_000

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def genre_playtime(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``(user_id, id, genre, year, playtime)`` for each complete library row and each genre of its game."""
    return _explode_genres(_join_owned_games(user_items, games))


def find_changed_partitions(
    user_items: DataFrame, old_games: DataFrame, new_games: DataFrame
) -> DataFrame:
    """Find the ``(genre, year)`` partitions that differ between two catalogs, without comparing fact rows.

    A partition contains a game's library rows once per occurrence of the genre in that game's genre list, so it
    changes if and only if that count changes for a game with at least one owner.
    """
    before, after = (
        _get_game_partitions(games).withColumn("n", F.lit(sign))
        for games, sign in ((old_games, -1), (new_games, 1))
    )
    deltas = (
        before.union(after)
        .groupBy("id", *PARTITION_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )
    return (
        deltas.join(
            _filter_complete_rows(user_items).select("id").distinct(), "id", "left_semi"
        )
        .select(*PARTITION_COLUMNS)
        .distinct()
    )


def build_partition_facts(
    user_items: DataFrame, games: DataFrame, slices: DataFrame
) -> DataFrame:
    """Build ``genre_playtime`` rows for the ``(genre, year)`` partitions in ``slices``, joining only their games."""
    game_partitions = lookup_join(
        _get_game_partitions(games), slices, PARTITION_COLUMNS, "left_semi"
    )
    return lookup_join(_filter_complete_rows(user_items), game_partitions, "id").select(
        "user_id", "id", *PARTITION_COLUMNS, "playtime"
    )


def summarize_partition_changes(
    old: DataFrame, new: DataFrame, changed_partitions: DataFrame
) -> DataFrame:
    """Return each partition's old and new ``n_rows`` and ``playtime``, with its ``change`` type."""
    keys = list(PARTITION_COLUMNS)
    metrics = ["n_rows", "playtime"]
    old_metrics = [f"old_{name}" for name in metrics]
    joined = (
        old.select(*keys, *metrics)
        .toDF(*keys, *old_metrics)
        .join(new.select(*keys, *metrics), keys, "full")
    )
    change_type = (
        F.when(F.col("old_n_rows").isNull(), "added")
        .when(F.col("n_rows").isNull(), "removed")
        .when(F.col("is_changed"), "changed")
        .otherwise("unchanged")
    )
    flagged = joined.join(
        changed_partitions.withColumn("is_changed", F.lit(True)), keys, "left"
    )
    return flagged.select(
        *keys, *old_metrics, *metrics, change_type.alias("change")
    ).fillna(0)


def playtime_by_game(user_items: DataFrame) -> DataFrame:
    """Aggregate complete library rows to ``(id, playtime, n_rows)``. Supports streaming input."""
    return (
        _filter_complete_rows(user_items)
        .groupBy("id")
        .agg(_sum_column("playtime"), F.count("*").alias("n_rows"))
    )


def playtime_by_genre_year(game_totals: DataFrame, games: DataFrame) -> DataFrame:
    """Roll up ``playtime_by_game`` to ``(genre, year, playtime, n_rows)``, joining only one row per game."""
    exploded = game_totals.join(_get_genres_and_year(games), "id").withColumn(
        "genre", F.explode("genres")
    )
    return exploded.groupBy("genre", "year").agg(
        _sum_column("playtime"), _sum_column("n_rows")
    )


def playtime_by_user_genre(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Sum playtime by user, genre and release year."""
    return _sum_yearly_playtime(_partition_facts_by_user(user_items, games))


def peak_year_by_genre(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Return the release year with the most playtime per genre, breaking ties by earliest year."""
    totals = playtime_by_genre_year(playtime_by_game(user_items), games).drop("n_rows")
    return keep_first(totals, ["genre"], [-F.col("playtime"), "year"])


def top_user_by_genre(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Return playtime by release year for the user with the most playtime in each genre.

    Ties are broken by smallest user id. Users are ranked without grouping by year, which would multiply the
    number of groups. A second scan then computes the yearly breakdown for the top users only.
    """
    totals = (
        _partition_facts_by_user(user_items, games)
        .groupBy("genre", "user_id")
        .agg(_sum_column("playtime"))
    )
    top_users = materialize(
        keep_first(totals, ["genre"], [-F.col("playtime"), "user_id"])
    )
    top_user_items = lookup_join(
        user_items, top_users.select("user_id"), "user_id", "left_semi"
    )
    return _sum_yearly_playtime(genre_playtime(top_user_items, games)).join(
        top_users, ["genre", "user_id"], "left_semi"
    )


def approx_players_by_genre(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate distinct owners and engaged players per genre with HyperLogLog. Only sketches are shuffled."""

    def estimate_distinct(users: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(users, _SKETCH_BITS))

    user_hash = F.xxhash64("user_id")
    return (
        genre_playtime(user_items, games)
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct(user_hash).alias("n_owners"),
            estimate_distinct(F.when(is_engaged(F.col("playtime")), user_hash)).alias(
                "n_engaged"
            ),
        )
    )


def approx_playtime_quantiles(user_items: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive playtimes per game."""
    played = user_items.filter(
        F.col("id").isNotNull() & (F.col("playtime_forever") > 0)
    )
    quantiles = F.percentile_approx(
        "playtime_forever", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return played.groupBy("id").agg(F.count("*").alias("n"), *quantile_columns)


def _partition_facts_by_user(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``genre_playtime`` partitioned by user, so per-user aggregations need no further shuffle.

    There are nearly as many groups as fact rows, so aggregating in the catalog join stage would exhaust memory.
    """
    return _explode_genres(
        repartition_by_row_count(
            _join_owned_games(user_items, games),
            user_items.count(),
            LIBRARY_ROWS_PER_TASK,
            "user_id",
        )
    )


def _join_owned_games(user_items: DataFrame, games: DataFrame) -> DataFrame:
    return lookup_join(
        _filter_complete_rows(user_items), _get_genres_and_year(games), "id"
    )


def _explode_genres(owned_games: DataFrame) -> DataFrame:
    return owned_games.select(
        "user_id", "id", F.explode("genres").alias("genre"), "year", "playtime"
    )


def _sum_yearly_playtime(facts: DataFrame) -> DataFrame:
    return facts.groupBy("genre", "user_id", "year").agg(_sum_column("playtime"))


def _filter_complete_rows(user_items: DataFrame) -> DataFrame:
    complete_rows = user_items.dropna(
        subset=["id", "item_name", "playtime_forever", "user_id"]
    )
    return complete_rows.select(
        "user_id", "id", F.col("playtime_forever").alias("playtime")
    )


def _get_genres_and_year(games: DataFrame) -> DataFrame:
    non_blank_genres = F.filter("genres", lambda genre: strip(genre) != "")
    valid_games = games.filter(
        F.col("genres").isNotNull() & F.col("release_date").isNotNull()
    )
    return valid_games.select(
        "id", non_blank_genres.alias("genres"), F.year("release_date").alias("year")
    )


def _get_game_partitions(games: DataFrame) -> DataFrame:
    return _get_genres_and_year(games).select(
        "id", F.explode("genres").alias("genre"), "year"
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
