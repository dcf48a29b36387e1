"""Tests comparing dense and sparse search, in broadcast and tiled modes, with brute-force results."""

from collections import Counter

import numpy as np
import pytest

from playlens.jobs import similar_games, similar_games_sql
from playlens.operators import dense_search, sparse_search, tiles
from playlens.operators.dense_search import (
    approximate_top_dot_products,
    top_dot_products,
)
from playlens.operators.sparse_search import (
    approximate_most_similar,
    find_similar_pairs,
    most_similar,
)
from playlens.operators.tiles import SearchLimits
from tests.support import assert_matches_sql, assert_same_rows, records, write_table

TILED_SEARCH_LIMITS = SearchLimits(broadcast_elements=0, block_rows=40)


def best(scores, ids, k, predicate=lambda query, entry, score: True):
    rows = []
    for query, row in enumerate(scores.tolist()):
        by_entry = {
            entry: score
            for score, entry in sorted(zip(row, ids))
            if predicate(query, entry, score)
        }
        top_k = sorted(by_entry, key=lambda entry: (-round(by_entry[entry], 9), entry))[
            :k
        ]
        rows += [
            dict(query=query, rank=rank, entry=entry, score=by_entry[entry])
            for rank, entry in enumerate(top_k, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def dense():
    """Vectors with widely varying norms; a third are identical, and one is the zero vector."""
    rng = np.random.default_rng(4)
    vectors = (
        (rng.normal(size=(240, 6)) * rng.lognormal(size=(240, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[::3], vectors[1] = vectors[0], 0
    return vectors


@pytest.fixture(scope="module")
def sparse():
    """Unit vectors over common and rare terms; a third are identical, and one shares no terms with the rest."""
    rng = np.random.default_rng(5)
    weights = (rng.random((450, 150)) < 0.7 / np.arange(1, 151) ** 0.8) * rng.integers(
        1, 4, (450, 150)
    ).astype(float)
    weights[:, 0] += 0.5
    weights[::3], weights[1], weights[:, -1] = weights[0], 0, 0
    weights[1, -1] = 1
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def make_dense_table(spark, id_col, ids, vectors):
    return spark.createDataFrame(
        list(zip(ids, vectors.tolist())), f"{id_col} bigint, vector array<float>"
    )


def make_sparse_tables(spark, weights):
    doc_freq = (weights > 0).sum(axis=0).tolist()
    rows = [
        (
            vector_id,
            sorted(
                (doc_freq[term], f"t{term}", weight)
                for term, weight in enumerate(vector)
                if weight
            ),
        )
        for vector_id, vector in enumerate(weights.tolist())
    ]
    df = spark.createDataFrame(
        rows,
        "query bigint, vector array<struct<df bigint, term string, weight double>>",
    )
    return df, df.withColumnRenamed("query", "entry")


@pytest.mark.parametrize(
    "limits", [SearchLimits(3 * 6, 3), SearchLimits(32 * 6, 32), SearchLimits()]
)
def test_top_dot_products_match_brute_force(spark, dense, limits):
    queries, entries = (
        make_dense_table(spark, id_col, range(240), dense)
        for id_col in ("query", "entry")
    )
    actual = top_dot_products(queries, entries, 5, decimals=9, limits=limits)
    assert_same_rows(actual, best(dense @ dense.T, range(240), 5))


@pytest.mark.parametrize("limits", [SearchLimits(32 * 6, 32), SearchLimits()])
def test_entry_with_multiple_vectors_uses_max_score(spark, dense, limits):
    ids = [0 if i % 2 else i % 23 for i in range(240)]
    queries = make_dense_table(spark, "query", range(240), dense)
    entries = make_dense_table(spark, "entry", ids, dense)
    assert_same_rows(
        top_dot_products(queries, entries, 5, limits=limits),
        best(dense @ dense.T, ids, 5),
    )


@pytest.mark.parametrize("limits", [SearchLimits(32 * 6, 32), SearchLimits()])
def test_excluded_entries_are_skipped(spark, dense, limits):
    excluded = {(query, query) for query in range(240)} | {
        (0, entry) for entry in range(238)
    }
    queries, entries = (
        make_dense_table(spark, id_col, range(240), dense)
        for id_col in ("query", "entry")
    )
    excluded_df = spark.createDataFrame(sorted(excluded), "query bigint, entry bigint")
    actual = top_dot_products(queries, entries, 5, exclude=excluded_df, limits=limits)
    assert_same_rows(
        actual,
        best(dense @ dense.T, range(240), 5, lambda *hit: hit[:2] not in excluded),
    )


def test_bucket_pruning_on_clustered_unit_vectors_preserves_exact_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(15, 24))[
        rng.integers(15, size=3000)
    ] + 0.15 * rng.normal(size=(3000, 24))
    vectors[:20] = rng.normal(size=(20, 24))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(np.float64)
    )
    pair_counts = []
    original_search = tiles.search_buckets

    def search_spy(probes, entries, *args):
        pair_counts.append(
            probes.join(entries.groupBy("bucket").count(), "bucket")
            .groupBy()
            .sum("count")
            .first()[0]
        )
        return original_search(probes, entries, *args)

    monkeypatch.setattr(tiles, "search_buckets", search_spy)
    queries = make_dense_table(spark, "query", range(300), vectors[::10])
    actual = top_dot_products(
        queries,
        make_dense_table(spark, "entry", range(3000), vectors),
        5,
        limits=SearchLimits(2000, 64),
    )
    assert_same_rows(actual, best(vectors[::10] @ vectors.T, range(3000), 5))
    assert sum(pair_counts) < 0.15 * 300 * 3000


def test_returns_top_k_when_no_score_is_positive(spark, dense):
    entries = np.abs(dense[2:])
    queries = -np.abs(dense[:30])
    tables = make_dense_table(spark, "query", range(30), queries), make_dense_table(
        spark, "entry", range(238), entries
    )
    assert_same_rows(
        top_dot_products(*tables, 5, limits=SearchLimits(60, 16)),
        best(queries @ entries.T, range(238), 5),
    )


def test_early_termination_in_large_block_preserves_exact_results(spark, dense):
    rng = np.random.default_rng(6)
    entries = (rng.normal(size=(7000, 6)) * rng.uniform(0.7, 1, size=(7000, 1))).astype(
        np.float32
    )
    entries[:, 0] = -np.abs(entries[:, 0]) - 1
    ids = rng.integers(0, 3000, 7000).tolist()
    queries = np.vstack([dense[:40], np.eye(6)])
    actual = top_dot_products(
        make_dense_table(spark, "query", range(46), queries),
        make_dense_table(spark, "entry", ids, entries),
        20,
    )
    assert_same_rows(actual, best(queries @ entries.T, ids, 20))


def test_approximate_dot_products_meet_target_recall(spark, monkeypatch):
    monkeypatch.setattr(dense_search, "FIRST_SHORTLIST", 16)
    vectors = (
        np.random.default_rng(7)
        .normal(size=(900, 6))
        .astype(np.float32)
        .astype(np.float64)
    )
    queries, entries = (
        make_dense_table(spark, id_col, range(900), vectors)
        for id_col in ("query", "entry")
    )
    actual = records(
        approximate_top_dot_products(
            queries, entries, 5, 0.9, limits=SearchLimits(10 * 6, 200)
        )
    )
    exact = {
        (hit["query"], hit["entry"]) for hit in best(vectors @ vectors.T, range(900), 5)
    }
    assert len(actual) == len(exact)
    assert 0.9 <= np.mean([(hit["query"], hit["entry"]) in exact for hit in actual]) < 1


@pytest.mark.parametrize("limits", [SearchLimits(), TILED_SEARCH_LIMITS])
def test_most_similar_matches_brute_force(spark, sparse, limits):
    actual = most_similar(*make_sparse_tables(spark, sparse), 5, limits=limits)
    assert_same_rows(
        actual,
        best(sparse @ sparse.T, range(450), 5, lambda query, entry, score: score > 0),
    )


@pytest.mark.parametrize("limits", [SearchLimits(), TILED_SEARCH_LIMITS])
@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_finds_all_pairs_meeting_similarity_threshold(spark, sparse, limits, threshold):
    actual = find_similar_pairs(
        *make_sparse_tables(spark, sparse), threshold, limits=limits
    )
    expected = set(
        map(
            tuple,
            np.argwhere(np.tril(sparse @ sparse.T, -1).round(9) >= threshold).tolist(),
        )
    )
    assert {(hit["query"], hit["entry"]) for hit in records(actual)} == expected


def test_approximate_search_meets_target_recall_with_exact_scores(
    spark, sparse, monkeypatch
):
    monkeypatch.setattr(sparse_search, "FIRST_STRETCH", 16)
    distinct = np.unique(sparse, axis=0)
    scores = distinct @ distinct.T
    exact = best(scores, range(len(distinct)), 5, lambda query, entry, score: score > 0)
    kth_scores = {hit["query"]: hit["score"] for hit in exact}
    actual = records(
        approximate_most_similar(
            *make_sparse_tables(spark, distinct), 5, 0.95, limits=TILED_SEARCH_LIMITS
        )
    )
    assert all(
        hit["score"] == pytest.approx(scores[hit["query"], hit["entry"]])
        for hit in actual
    )
    assert max(Counter(hit["query"] for hit in actual).values()) == 5
    assert sum(
        hit["score"] >= kth_scores[hit["query"]] - 1e-6 for hit in actual
    ) >= 0.95 * len(exact)


def test_tiled_search_keeps_all_neighbours_of_games_with_identical_features(
    spark, tmp_path
):
    def make_game(game_id):
        tags = [f"rare{game_id // 7}x{i}" for i in range(6)]
        return dict(
            id=game_id,
            title=f"Game {game_id}",
            genres=["Action"],
            tags=tags,
            developer="Studio",
        )

    write_table(tmp_path, "stop_words", [])
    write_table(tmp_path, "games", map(make_game, range(70)))
    write_table(tmp_path, "reviews", [dict(review_id=i, item_id=i) for i in range(70)])
    data_dir = write_table(tmp_path, "store_pages", [])
    limits = SearchLimits(broadcast_elements=0)
    similar_df = similar_games.recommend_similar_items(spark, data_dir, limits=limits)
    assert_matches_sql(similar_df, data_dir, similar_games_sql.SIMILAR_ITEMS)
    assert_matches_sql(
        similar_games.cosine_pairs(spark, data_dir, limits=limits),
        data_dir,
        similar_games_sql.COSINE_PAIRS,
    )
