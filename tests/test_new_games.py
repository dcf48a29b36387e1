"""Tests for the label-aware recommender: cold-start ranking quality and embedding composition."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from playlens.jobs import answers_sql
from playlens.jobs.new_games import (
    MODEL_FOLDER,
    recommend_new_games,
    train_label_recommender,
)
from playlens.models.label_embeddings import PRIOR_GAMES, LabelEmbeddings
from playlens.operators.factorization import Training
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
    write_table,
)
from tests.test_recommender import (
    StoredVectors,
    assert_beats_popularity_baseline,
    query_positive_pairs,
    rank_items,
)


def labels_by_game(data_dir):
    liked_items = {pair["item_id"] for pair in query_positive_pairs(data_dir)}
    interactions = run_sql(data_dir, answers_sql.INTERACTIONS).to_pylist()
    labels = {
        row["item_id"]: set(row["labels"])
        for row in interactions
        if row["item_id"] in liked_items
    }
    for game in read_table(data_dir, "games"):
        labels[game["id"]] = {*(game["genres"] or []), *(game["tags"] or [])} - {None}
    return labels


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("model")
    return records(train_label_recommender(spark, medium_dir, str(out_dir))), str(
        out_dir / MODEL_FOLDER
    )


@pytest.fixture(scope="module")
def pairs(medium_dir):
    return {
        (pair["user_id"], pair["item_id"]) for pair in query_positive_pairs(medium_dir)
    }


def test_every_training_user_and_every_game_has_a_vector(trained, pairs, medium_dir):
    counts = Counter(
        key
        for user, item in pairs
        if item % 7
        for key in (("user", user), ("item", str(item)))
    )
    expected = {("item", str(item)): 0 for item in labels_by_game(medium_dir)} | dict(
        counts
    )
    assert sorted(
        ((row["kind"], row["entity_id"]), row["n_pairs"]) for row in trained[0]
    ) == sorted(expected.items())
    assert all(
        len(row["features"]) == 16 and np.isfinite(row["features"]).all()
        for row in trained[0]
    )


def test_model_beats_popularity_baselines_on_training_and_held_out_games(
    spark, trained, pairs, medium_dir
):
    vectors = StoredVectors(spark, trained[1])
    labels = labels_by_game(medium_dir)
    train_pairs = {(user, item) for user, item in pairs if item % 7}
    warm_items = {item for _, item in train_pairs}
    cold_vectors = {
        item: vector for item, vector in vectors.items.items() if item not in warm_items
    }
    label_likes = Counter(label for _, item in train_pairs for label in labels[item])
    popularity = np.array(
        [
            np.mean([label_likes[label] for label in labels[item]] or [0])
            for item in cold_vectors
        ]
    )

    def mean_percentile_rank(score_fn):
        ranks_by_item = defaultdict(list)
        for user, item in pairs - train_pairs:
            if user in vectors.users:
                scores = score_fn(user)
                ranks_by_item[item].append(
                    np.mean(scores < scores[list(cold_vectors).index(item)])
                )
        return np.mean([np.mean(ranks) for ranks in ranks_by_item.values()])

    model_percentile = mean_percentile_rank(
        lambda user: np.array(list(cold_vectors.values())) @ vectors.users[user]
    )
    assert model_percentile > max(
        0.7, mean_percentile_rank(lambda user: popularity) + 0.1
    )
    vectors.items = {item: vectors.items[item] for item in warm_items}
    vectors.item_matrix = np.array(list(vectors.items.values()))
    assert_beats_popularity_baseline(vectors, train_pairs)


def test_label_vectors_are_smoothed_centroids_and_cold_start_vectors_average_them(
    spark, trained, pairs, medium_dir
):
    model = LabelEmbeddings.load(spark, trained[1])
    labels = labels_by_game(medium_dir)
    item_vectors = StoredVectors(spark, trained[1]).items
    warm_items = {item for _, item in pairs if item % 7}
    centroids = {
        row["label"]: np.array(row["features"]) for row in records(model.labels)
    }
    assert centroids.keys() == {label for item in warm_items for label in labels[item]}
    for label, centroid in centroids.items():
        member_vectors = [
            item_vectors[item] for item in warm_items if label in labels[item]
        ]
        assert centroid == pytest.approx(
            sum(member_vectors) / (len(member_vectors) + PRIOR_GAMES), abs=1e-6
        )
    for item in item_vectors.keys() - warm_items:
        label_vectors = [centroids[label] for label in labels[item] & centroids.keys()]
        assert item_vectors[item] == pytest.approx(
            np.mean(label_vectors or [np.zeros(16)], axis=0), abs=1e-6
        )

    cold_item = max(
        item_vectors.keys() - warm_items, key=lambda item: len(labels[item])
    )
    games = [
        (1, [*labels[cold_item], *labels[cold_item], "never seen", None]),
        (2, []),
        (3, None),
        (4, ["never seen"]),
    ]
    actual = collect_sorted_tuples(
        model.vectors_for(
            spark.createDataFrame(games, "item_id bigint, labels array<string>")
        )
    )
    assert actual == [
        (1, item_vectors[cold_item].tolist()),
        *[(item, [0.0] * 16) for item in (2, 3, 4)],
    ]


def test_held_out_likes_do_not_leak_into_vectors(spark, small_dir, tmp_path):
    for name in ("games", "store_pages"):
        write_table(tmp_path, name, read_table(small_dir, name))
    train_reviews = [
        row for row in read_table(small_dir, "reviews") if (row["item_id"] or 1) % 7
    ]
    train_dir = write_table(tmp_path, "reviews", train_reviews)
    with_holdout, without_holdout = (
        collect_sorted_tuples(
            train_label_recommender(spark, data_dir, training=Training(iterations=2))
        )
        for data_dir in (small_dir, train_dir)
    )
    assert without_holdout and all(row in with_holdout for row in without_holdout)


def test_recommends_top_games_with_no_likes_that_user_has_not_reviewed(
    spark, odd_dir, out_dir
):
    actual = recommend_new_games(
        spark, odd_dir, out_dir, training=Training(iterations=2)
    )
    vectors = StoredVectors(spark, f"{out_dir}/{MODEL_FOLDER}")
    reviewed_by_user = defaultdict(set)
    for row in read_table(odd_dir, "reviews"):
        reviewed_by_user[row["user_id"]].add(row["item_id"])
    positive_pairs = query_positive_pairs(odd_dir)
    liked_items = {pair["item_id"] for pair in positive_pairs}
    expected = [
        dict(user_id=user, rank=rank, item_id=item, score=vectors.scores(user)[item])
        for user in {pair["user_id"] for pair in positive_pairs}
        for rank, item in enumerate(
            rank_items(vectors.scores(user), liked_items | reviewed_by_user[user])[:5],
            1,
        )
    ]
    assert_same_rows(actual, expected)
