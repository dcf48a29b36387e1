"""Tests for collaborative recommender quality and consistency with the stored embeddings."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from playlens.jobs import recommender, recommender_sql
from playlens.models.embeddings import Embeddings
from playlens.operators.factorization import Training
from tests.support import (
    Stopped,
    assert_same_rows,
    read_table,
    records,
    run_sql,
    stopping_before_commit,
    collect_sorted_tuples,
    versions,
    write_table,
)


class StoredVectors:
    def __init__(self, spark, path):
        model = Embeddings.load(spark, path)
        self.users = {
            row.user_id: np.array(row.features) for row in model.users.collect()
        }
        self.items = {
            row.item_id: np.array(row.features) for row in model.items.collect()
        }
        self.item_matrix = np.array(list(self.items.values()))

    def scores(self, user):
        return dict(
            zip(self.items, (self.item_matrix * self.users[user]).sum(axis=1).tolist())
        )


def rank_items(scores, exclude=()):
    return sorted(scores.keys() - exclude, key=lambda item: (-scores[item], item))


def query_positive_pairs(data_dir):
    return run_sql(
        data_dir, f"{recommender_sql.POSITIVE_PAIRS} ORDER BY review_id"
    ).to_pylist()


def assert_beats_popularity_baseline(vectors, pairs):
    popular = rank_items(Counter(item for _, item in pairs))[:10]
    scores = {user: vectors.scores(user) for user in vectors.users}
    top_ten = {
        user: rank_items(user_scores)[:10] for user, user_scores in scores.items()
    }
    percentiles = [
        np.mean(np.fromiter(scores[user].values(), float) < scores[user][item])
        for user, item in pairs
    ]
    assert np.mean(percentiles) >= 0.85
    assert sum(item in top_ten[user] for user, item in pairs) > sum(
        item in popular for _, item in pairs
    )


def reference_similar_user_recommendations(vectors, pairs, users):
    reviewer_vectors = np.array([vectors.users[pair["user_id"]] for pair in pairs])
    for user in users:
        dot_products = (reviewer_vectors * vectors.users[user]).sum(axis=1).tolist()
        scores = {
            item: score
            for score, item in sorted(
                zip(dot_products, [pair["item_id"] for pair in pairs])
            )
        }
        for rank, item in enumerate(rank_items(scores)[:5], 1):
            yield dict(user_id=user, rank=rank, item_id=item, score=scores[item])


def test_embeddings_fit_training_pairs(spark, medium_dir, out_dir):
    pairs = [
        (pair["user_id"], pair["item_id"]) for pair in query_positive_pairs(medium_dir)
    ]
    actual = recommender.train_embeddings(spark, medium_dir, out_dir).collect()
    counts = Counter(
        entity
        for user, item in pairs
        for entity in (("user", user), ("item", str(item)))
    )
    assert sorted(((row.kind, row.entity_id), row.n_pairs) for row in actual) == sorted(
        counts.items()
    )
    assert all(
        len(row.features) == 16 and np.isfinite(row.features).all() for row in actual
    )
    assert_beats_popularity_baseline(StoredVectors(spark, out_dir), set(pairs))


def test_index_stores_reviewer_vector_per_pair_and_training_is_deterministic(
    spark, odd_dir, out_dir
):
    recommender.train_embeddings(spark, odd_dir, out_dir)
    users = StoredVectors(spark, out_dir).users
    expected = [
        (pair["user_id"], pair["item_id"], users[pair["user_id"]].tolist())
        for pair in query_positive_pairs(odd_dir)
    ]
    assert collect_sorted_tuples(recommender.retrieval_index(spark, odd_dir)) == sorted(
        expected
    )


def test_known_users_get_recommendations_from_most_similar_users(
    spark, odd_dir, out_dir
):
    actual = records(recommender.recommend_for_user(spark, odd_dir, out_dir))
    pairs = query_positive_pairs(odd_dir)
    vectors = StoredVectors(spark, out_dir)
    titles = {pair["item_id"]: pair["title"] for pair in pairs}
    log = read_table(odd_dir, "api_requests")
    user_by_request = {
        row["request_id"]: row["argument"]
        for row in log
        if row["endpoint"] == "recommend_for_user"
    }
    expected = reference_similar_user_recommendations(
        vectors, pairs, vectors.users.keys() & user_by_request.values()
    )
    expected = [row | {"title": titles[row["item_id"]]} for row in expected]
    assert_same_rows(actual, expected)
    assert collect_sorted_tuples(
        recommender.answer_user_requests(spark, odd_dir, out_dir)
    ) == [
        (
            request_id,
            user,
            user in vectors.users,
            [row["title"] for row in expected if row["user_id"] == user],
        )
        for request_id, user in sorted(user_by_request.items())
    ]


def test_recommendations_for_all_users_reach_90_percent_recall(
    spark, medium_dir, out_dir
):
    actual = records(recommender.recommend_for_all_users(spark, medium_dir, out_dir))
    vectors = StoredVectors(spark, out_dir)
    exact = list(
        reference_similar_user_recommendations(
            vectors, query_positive_pairs(medium_dir), vectors.users
        )
    )
    kth_scores = {row["user_id"]: row["score"] for row in exact}
    assert (
        len({(row["user_id"], row["item_id"]) for row in actual})
        == len(actual)
        == len(exact)
    )
    assert (
        np.mean([row["score"] >= kth_scores[row["user_id"]] - 1e-6 for row in actual])
        >= 0.9
    )


def test_previous_model_is_preserved_and_reused_after_interrupted_retraining(
    spark, small_dir, out_dir, monkeypatch
):
    def train(seed):
        training = Training(iterations=1, seed=seed)
        return collect_sorted_tuples(
            recommender.train_embeddings(spark, small_dir, out_dir, training=training)
        )

    original = train(1)
    index = collect_sorted_tuples(Embeddings.load(spark, out_dir).index)
    with stopping_before_commit(monkeypatch, "retrieval_index", 2), pytest.raises(
        Stopped
    ):
        train(2)
    assert (train(1), collect_sorted_tuples(Embeddings.load(spark, out_dir).index)) == (
        original,
        index,
    )
    assert versions(out_dir, "release") == 1
    assert train(2) != original


def test_fold_in_adds_new_reviews_and_preserves_unaffected_vectors(
    spark, medium_dir, out_dir, monkeypatch
):
    loaded_at = {
        row["review_id"]: row["loaded_at"] for row in read_table(medium_dir, "reviews")
    }
    old, new = Counter(), Counter()
    for pair in query_positive_pairs(medium_dir):
        (old if loaded_at[pair["review_id"]] < datetime(2016, 10, 1) else new)[
            pair["user_id"], pair["item_id"]
        ] += 1
    with stopping_before_commit(monkeypatch, "release", 2), pytest.raises(Stopped):
        recommender.fold_in_new_reviews(spark, medium_dir, out_dir)
    base = StoredVectors(spark, out_dir)
    assert (base.users.keys(), base.items.keys()) == tuple(map(set, zip(*old)))

    actual = records(recommender.fold_in_new_reviews(spark, medium_dir, out_dir))
    updated = StoredVectors(spark, out_dir)
    active_users = {user for user, _ in new}
    known_item_pairs = Counter(
        {pair: count for pair, count in (old + new).items() if pair[1] in base.items}
    )
    n_known, n_all = (
        Counter(user for user, _ in pairs) for pairs in (known_item_pairs, old + new)
    )

    def build_expected_row(user):
        features = updated.users[user].tolist() if n_known[user] else None
        counts = dict(n_known=n_known[user], n_unknown=n_all[user] - n_known[user])
        return dict(
            user_id=user, is_new=user not in base.users, **counts, features=features
        )

    assert_same_rows(actual, map(build_expected_row, active_users))
    assert all(
        (updated.items[item] == vector).all() for item, vector in base.items.items()
    )
    assert all(
        (updated.users[user] == base.users[user]).all()
        for user in base.users.keys() - active_users
    )
    indexed = {
        pair: count for pair, count in (old + new).items() if pair[0] in updated.users
    }
    assert (
        Counter(
            collect_sorted_tuples(
                Embeddings.load(spark, out_dir).index.select("user_id", "item_id")
            )
        )
        == indexed
    )
    assert_beats_popularity_baseline(updated, known_item_pairs.keys() - old.keys())


def test_topk_accuracy_matches_stored_vectors(spark, odd_dir, out_dir):
    actual = collect_sorted_tuples(recommender.topk_accuracy(spark, odd_dir, out_dir))
    pairs = query_positive_pairs(odd_dir)
    vectors = StoredVectors(spark, out_dir)
    popular = rank_items(Counter(pair["item_id"] for pair in pairs))
    ranks = np.array(
        [
            rank_items(vectors.scores(pair["user_id"])).index(pair["item_id"])
            for pair in pairs
        ]
    )
    popularity_ranks = np.array([popular.index(pair["item_id"]) for pair in pairs])
    assert actual == [
        (k, len(pairs), np.mean(ranks < k), np.mean(popularity_ranks < k))
        for k in (1, 5, 10, 50, 100)
    ]


def test_holdout_hit_rate_beats_popularity_baseline(spark, medium_dir, out_dir):
    actual = records(
        recommender.evaluate_recommender_holdout(spark, medium_dir, out_dir)
    )
    liked = defaultdict(dict)
    for pair in query_positive_pairs(medium_dir):
        liked[pair["user_id"]].setdefault(pair["item_id"])
    held_out = {
        user: items.popitem()[0] for user, items in liked.items() if len(items) >= 3
    }
    popularity = Counter(item for items in liked.values() for item in items)
    vectors = StoredVectors(spark, f"{out_dir}/holdout_model")
    assert vectors.items.keys() == popularity.keys()

    def build_expected_row(user, item):
        recommended, popular = (
            rank_items(scores, liked[user])[:10]
            for scores in (vectors.scores(user), popularity)
        )
        hits = dict(hit=item in recommended, popular_hit=item in popular)
        return dict(user_id=user, held_out_item=item, recommended=recommended, **hits)

    assert_same_rows(
        actual, [build_expected_row(user, item) for user, item in held_out.items()]
    )
    assert sum(row["hit"] for row in actual) > sum(row["popular_hit"] for row in actual)


def test_holdout_hit_rate_beats_popularity_baseline_on_skewed_data(
    spark, medium_dir, tmp_path
):
    for name in ("games", "store_pages"):
        write_table(tmp_path, name, read_table(medium_dir, name))
    ((hot_id, _),) = Counter(
        pair["item_id"] for pair in query_positive_pairs(medium_dir)
    ).most_common(1)
    reviews = [
        row if row["review_id"] % 3 else row | {"item_id": hot_id}
        for row in read_table(medium_dir, "reviews")
    ]
    actual = records(
        recommender.evaluate_recommender_holdout(
            spark, write_table(tmp_path, "reviews", reviews)
        )
    )
    assert sum(row["hit"] for row in actual) > sum(row["popular_hit"] for row in actual)


def test_playtime_recommender_returns_top_unowned_games(spark, odd_dir, out_dir):
    actual = records(recommender.train_playtime_recommender(spark, odd_dir, out_dir))
    vectors = StoredVectors(spark, f"{out_dir}/playtime_model")
    owned = defaultdict(set)
    engaged_pairs = set()
    for row in read_table(odd_dir, "user_items"):
        owned[row["user_id"]].add(row["id"])
        if (
            None not in (row["user_id"], row["id"])
            and (row["playtime_forever"] or 0) > 50
        ):
            engaged_pairs.add((row["user_id"], row["id"]))
    assert_beats_popularity_baseline(vectors, engaged_pairs)
    expected = [
        dict(user_id=user, rank=rank, id=item, score=vectors.scores(user)[item])
        for user in {user for user, _ in engaged_pairs}
        for rank, item in enumerate(
            rank_items(vectors.scores(user), owned[user])[:5], 1
        )
    ]
    assert_same_rows(actual, expected)


def test_training_sample_is_subset_of_positive_pairs(spark, odd_dir):
    pairs = [
        (pair["review_id"], pair["user_id"], pair["item_id"])
        for pair in query_positive_pairs(odd_dir)
    ]
    assert collect_sorted_tuples(recommender.training_sample(spark, odd_dir)) == pairs
    sample = collect_sorted_tuples(recommender.training_sample(spark, odd_dir, size=50))
    assert len(sample) == len(set(sample) & set(pairs)) == 50
