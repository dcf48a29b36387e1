"""Tests for incrementally refreshing stored recommenders and releases without retraining or refitting."""

import shutil
from datetime import datetime

import pytest

from playlens.jobs import answers_sql, recommender, serving, similar_games_sql
from playlens.jobs.similar_games import update_similar_items
from playlens.models import embeddings
from playlens.operators.factorization import Training
from playlens.operators.tiles import SearchLimits
from playlens.plans import content
from playlens.sources.tables import Tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_table,
    records,
    run_sql,
    stopping_before_commit,
    collect_sorted_tuples,
    versions,
    write_table,
)
from tests.test_recommender import (
    StoredVectors,
    reference_similar_user_recommendations,
    query_positive_pairs,
)

SINGLE_ITERATION_TRAINING = Training(iterations=1)
EARLY = datetime(2016, 9, 30)
LATE = datetime(2016, 10, 1)


@pytest.fixture
def family(tmp_path):
    """Eight games with identical features, plus new games with tied scores, case-variant titles or only unseen terms."""
    initial_games = [
        (f"Part {n}", ["Action", f"Tag{n // 8}"], "Studio") for n in range(12)
    ] + [("Alone", ["Chess"], "Solo")]
    new_games = [
        ("Late But First", ["Action", "Tag0", "Unknown"], "Studio"),
        ("Part 0", ["Chess"], "Solo"),
        ("PART 0", ["Chess"], "Other"),
        ("Strange", ["Unheard"], "Nobody"),
        ("Last", ["Action", "Tag1"], "Studio"),
    ]
    games = [
        dict(id=n, title=title, tags=tags, developer=dev)
        for n, (title, tags, dev) in enumerate(initial_games + new_games)
    ]
    reviews = [
        dict(
            review_id=-1 if n == 13 else n,
            item_id=n,
            loaded_at=EARLY if n < 13 else LATE,
        )
        for n in range(18)
    ]
    for name, rows in (
        ("games", games),
        ("reviews", reviews),
        ("store_pages", []),
        ("stop_words", []),
    ):
        write_table(tmp_path / "data", name, rows)
    return str(tmp_path / "data")


def test_incremental_updates_match_full_search_after_interruption(
    spark, family, out_dir, monkeypatch
):
    reviews = read_table(family, "reviews")
    write_table(family, "reviews", reviews[:13])
    baseline = run_sql(family, similar_games_sql.UPDATED_SIMILAR_ITEMS).to_pylist()
    write_table(family, "reviews", reviews[:13] + reviews[15:])
    with stopping_before_commit(monkeypatch, "similar_items", 2), pytest.raises(
        Stopped
    ):
        update_similar_items(spark, family, out_dir)
    assert_same_rows(Tables(spark, out_dir).read("similar_items"), baseline)
    update_similar_items(spark, family, out_dir)
    write_table(family, "reviews", reviews)
    for _ in range(2):
        actual = update_similar_items(spark, family, out_dir)
        assert_matches_sql(actual, family, similar_games_sql.UPDATED_SIMILAR_ITEMS)
    assert collect_sorted_tuples(
        Tables(spark, out_dir).read("item_corpus").select("item_id")
    ) == [(n,) for n in range(18) if n != 14]
    assert (
        versions(out_dir, "release"),
        versions(out_dir, "release/tables/term_statistics"),
    ) == (3, 1)


def test_tiled_update_skips_comparisons_between_existing_games(
    spark, family, out_dir, monkeypatch
):
    with stopping_before_commit(monkeypatch, "item_corpus", 2), pytest.raises(Stopped):
        update_similar_items(spark, family, out_dir)
    existing_on_both_sides = []

    def spy_on(search):
        def wrapper(queries, entries, *args, **kwargs):
            existing_dfs = queries.filter("query < 13"), entries.filter(
                "entry BETWEEN 0 AND 12"
            )
            existing_on_both_sides.append(not any(df.isEmpty() for df in existing_dfs))
            return search(queries, entries, *args, **kwargs)

        return wrapper

    for name in ("most_similar", "challengers"):
        monkeypatch.setattr(content, name, spy_on(getattr(content, name)))
    actual = update_similar_items(
        spark, family, out_dir, limits=SearchLimits(broadcast_elements=0, block_rows=8)
    )
    assert_matches_sql(actual, family, similar_games_sql.UPDATED_SIMILAR_ITEMS)
    assert existing_on_both_sides == [False, False]


def test_refreshed_release_includes_all_reviews_without_retraining(
    spark, odd_dir, out_dir, monkeypatch
):
    with stopping_before_commit(monkeypatch, "release", 2), pytest.raises(Stopped):
        serving.refresh_release(
            spark, odd_dir, out_dir, training=SINGLE_ITERATION_TRAINING
        )
    initial_responses = records(
        serving.answer_request_log(spark, odd_dir, release_dir=out_dir)
    )
    initial_release = Tables(spark, out_dir).release

    monkeypatch.delattr(embeddings, "train")
    actual = {
        row["request_id"]: row
        for row in records(serving.refresh_release(spark, odd_dir, out_dir))
    }
    assert len(actual) == len(initial_responses)
    assert all(
        actual[row["request_id"]]["found_before"] == row["found"]
        for row in initial_responses
    )
    assert all(row["found"] >= row["found_before"] for row in actual.values())
    for row in run_sql(odd_dir, answers_sql.ANSWERED_REQUESTS).to_pylist():
        assert row.items() <= actual[row["request_id"]].items()
    out = Tables(spark, out_dir)
    pairs = query_positive_pairs(odd_dir)
    vectors = StoredVectors(spark, out_dir)
    assert_matches_sql(
        out.read("similar_items"), odd_dir, similar_games_sql.UPDATED_SIMILAR_ITEMS
    )

    indexed = [pair for pair in pairs if pair["user_id"] in vectors.users]
    titles = {pair["item_id"]: pair["title"] for pair in pairs}
    assert collect_sorted_tuples(
        out.read("retrieval_index").drop("features")
    ) == sorted((p["user_id"], p["item_id"]) for p in indexed)
    for request in read_table(odd_dir, "api_requests"):
        if request["endpoint"] == "recommend_for_user":
            expected = reference_similar_user_recommendations(
                vectors, indexed, vectors.users.keys() & {request["argument"]}
            )
            assert actual[request["request_id"]]["user_titles"] == [
                titles[row["item_id"]] for row in expected
            ]

    table_versions = dict(
        collect_sorted_tuples(
            serving.refresh_stored_release(spark, odd_dir, release_dir=out_dir)
        )
    )
    assert (table_versions, versions(out_dir, "release")) == (out.release.versions, 2)
    assert all(
        table_versions[name] == initial_release.versions[name]
        for name in ("item_vectors", "term_statistics")
    )
    with pytest.raises(ValueError, match="contradicts"):
        serving.refresh_stored_release(
            spark, odd_dir, release_dir=out_dir, cutoff="2015-01-01"
        )


def test_refresh_raises_when_release_is_missing(spark, odd_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="no complete release"):
        serving.refresh_stored_release(spark, odd_dir, release_dir=out_dir)


def test_training_publishing_fold_in_and_serving_share_one_model(
    spark, small_dir, tmp_path, out_dir, monkeypatch
):
    data_dir = str(
        shutil.copytree(small_dir, tmp_path / "data", copy_function=shutil.copyfile)
    )
    reviews = read_table(data_dir, "reviews")
    write_table(
        data_dir,
        "reviews",
        [row for row in reviews if row["loaded_at"] < datetime(2015, 6, 1)],
    )
    recommender.train_embeddings(
        spark, data_dir, out_dir, training=SINGLE_ITERATION_TRAINING
    )
    trained = StoredVectors(spark, out_dir)

    monkeypatch.delattr(embeddings, "train")
    with pytest.raises(ValueError, match="contradicts"):
        serving.refresh_release(spark, data_dir, out_dir, cutoff="2014-01-01")
    serving.publish_release(
        Tables(spark, data_dir), Tables(spark, out_dir), SINGLE_ITERATION_TRAINING
    )
    write_table(data_dir, "reviews", reviews)
    with pytest.raises(ValueError, match="contradicts"):
        recommender.fold_in_new_reviews(spark, data_dir, out_dir, since="2016-10-01")
    recommender.fold_in_new_reviews(spark, data_dir, out_dir)
    responses = records(
        serving.serve_request_log(
            spark, data_dir, out_dir, training=SINGLE_ITERATION_TRAINING
        )
    )

    served = StoredVectors(spark, out_dir)
    assert (served.item_matrix == trained.item_matrix).all()
    assert served.users.keys() > trained.users.keys()
    user_responses = [
        row for row in responses if row["endpoint"] == "recommend_for_user"
    ]
    assert all(
        row["found"] == (row["subject"] in served.users) for row in user_responses
    )
