"""Tests that approximate results and predictions stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import mean, median

import pytest

from playlens.jobs import answers_sql, exploration, similar_games, similar_games_sql
from playlens.jobs.pricing import predict_price
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
    write_table,
)


def test_approx_player_counts_are_within_five_percent(spark, medium_dir):
    exact = run_sql(
        medium_dir,
        f"""SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (playtime > 50)
        FROM ({answers_sql.GENRE_PLAYTIME}) GROUP BY genre ORDER BY genre""",
    )
    assert collect_sorted_tuples(
        exploration.approx_players_by_genre(spark, medium_dir)
    ) == [
        (
            genre,
            n_rows,
            pytest.approx(n_owners, rel=0.05),
            pytest.approx(n_engaged, rel=0.05),
        )
        for genre, n_rows, n_owners, n_engaged in zip(*exact.to_pydict().values())
    ]


def test_approx_playtime_quantiles_have_rank_error_within_one_percent(
    spark, medium_dir
):
    playtimes = defaultdict(list)
    for row in read_table(medium_dir, "user_items"):
        if row["id"] is not None and (row["playtime_forever"] or 0) > 0:
            playtimes[row["id"]].append(row["playtime_forever"])
    actual = collect_sorted_tuples(
        exploration.approx_playtime_quantiles(spark, medium_dir)
    )
    assert [row[:2] for row in actual] == sorted(
        (game_id, len(values)) for game_id, values in playtimes.items()
    )
    for game_id, n, *estimates in actual:
        values = sorted(playtimes[game_id])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def test_approx_neighbor_recall_is_at_least_ninety_percent(spark, medium_dir):
    exact = run_sql(
        medium_dir, f"{similar_games_sql.SIMILAR_ITEMS} ORDER BY rank"
    ).to_pylist()
    cutoff_scores = {row["item_id"]: row["score"] for row in exact}
    actual = records(similar_games.approx_similar_items(spark, medium_dir))
    assert all(
        row["item_id"] != row["neighbor_id"] and row["rank"] <= 5 and row["score"] > 0
        for row in actual
    )
    assert len({(row["item_id"], row["neighbor_id"]) for row in actual}) == len(actual)
    assert sum(
        row["score"] >= cutoff_scores[row["item_id"]] - 1e-6 for row in actual
    ) >= 0.9 * len(exact)


def test_price_predictions_beat_median_baseline_without_target_leakage(
    spark, medium_dir, tmp_path
):
    games = {
        game["id"]: game
        for game in [*read_table(medium_dir, "games"), *EDGE_CASE_ROWS["games"]]
    }
    actual = collect_sorted_tuples(
        predict_price(spark, write_table(tmp_path / "first", "games", games.values()))
    )
    median_price = median(
        games[game_id]["price"] for game_id, split, _ in actual if split == "train"
    )
    test_predictions = {
        game_id: prediction for game_id, split, prediction in actual if split == "test"
    }
    assert len(actual) == len(games)
    assert all(
        math.isfinite(prediction) and prediction >= 0 for _, _, prediction in actual
    )
    mae = mean(
        abs(games[game_id]["price"] - prediction)
        for game_id, prediction in test_predictions.items()
    )
    assert mae < 0.9 * mean(
        abs(games[game_id]["price"] - median_price) for game_id in test_predictions
    )

    repriced = [
        game | {"price": 999.0} if game["id"] in test_predictions else game
        for game in games.values()
    ]
    assert (
        collect_sorted_tuples(
            predict_price(spark, write_table(tmp_path / "second", "games", repriced))
        )
        == actual
    )


def test_rare_developers_rare_tags_and_old_release_dates_affect_predicted_price(
    spark, tmp_path
):
    defaults = dict(
        genres=["Action"],
        tags=["common"],
        developer="Unknown",
        release_date=date(2010, 1, 1),
    )
    priced = [
        defaults
        | dict(developer=f"Studio {n % 600}", tags=[f"tag {n % 600}"], price=5.0)
        for n in range(1800)
    ]
    rare_features = [
        dict(developer="Rare"),
        dict(tags=["rare"]),
        dict(release_date=date(1950, 1, 1)),
    ]
    priced += [defaults | feature | dict(price=90.0) for feature in rare_features]
    unseen = defaults | dict(developer="New", tags=[])
    unpriced = [
        unseen | feature
        for feature in (dict(release_date=date(1975, 1, 1)), {}, *rare_features)
    ]
    games = [
        game | dict(id=7 * index + 1) for index, game in enumerate(priced + unpriced)
    ]
    actual = collect_sorted_tuples(
        predict_price(spark, write_table(tmp_path, "games", games))
    )
    price_1975, base_price, rare_developer_price, rare_tag_price, price_1950 = (
        price for _, _, price in actual[-5:]
    )
    assert min(rare_developer_price, rare_tag_price) > base_price
    assert price_1950 > price_1975
