"""End-to-end tests for applying a data delivery and serving a request log from a release."""

import shutil

import pytest

from playlens.jobs import (
    answers_sql,
    loads_sql,
    sentiment_sql,
    serving,
    similar_games_sql,
)
from playlens.jobs.deliveries import apply_delivery
from playlens.operators.factorization import Training
from playlens.plans.answers import ANSWER_SPECS, union_answers
from playlens.plans.interactions import find_changed_descriptions
from playlens.questions import answer_batch
from playlens.sources.tables import Tables
from tests import by_hand
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_table,
    records,
    run_sql,
    stopping_before_commit,
    versions,
    write_table,
)


def write_reference_merge(source_dir, output_dir):
    output_dir = shutil.copytree(source_dir, output_dir)
    write_table(
        output_dir, "games", run_sql(source_dir, loads_sql.MERGED_CATALOG).to_pylist()
    )
    libraries = by_hand.replace_libraries(
        read_table(source_dir, "user_items"), read_table(source_dir, "library_dump")
    )
    write_table(output_dir, "user_items", libraries)
    existing_reviews = read_table(source_dir, "reviews")
    new_reviews = by_hand.find_new_reviews(
        existing_reviews, read_table(source_dir, "review_dump")
    )
    write_table(
        output_dir,
        "reviews",
        [row | {"review": by_hand.clean_text(row["review"])} for row in new_reviews],
    )
    labels = {
        row["review_id"]: row
        for row in run_sql(output_dir, sentiment_sql.LABELLED_REVIEWS).to_pylist()
    }
    return write_table(
        output_dir,
        "reviews",
        existing_reviews + [row | labels[row["review_id"]] for row in new_reviews],
    )


def reference_changes(before_dir, after_dir):
    def compute_answers(data_dir):
        rows = run_sql(data_dir, answers_sql.ALL_ANSWERS).to_pylist()
        return {
            (row["answer"], row["subject"], row["entry"]): (row["name"], row["amount"])
            for row in rows
        }

    old = compute_answers(before_dir)
    new = compute_answers(after_dir)
    columns = (
        "answer",
        "subject",
        "entry",
        "old_name",
        "old_amount",
        "name",
        "amount",
        "change",
    )
    for key in old.keys() | new.keys():
        diff_type = (
            "added" if key not in old else "removed" if key not in new else "changed"
        )
        change = "unchanged" if old.get(key) == new.get(key) else diff_type
        yield dict(
            zip(
                columns,
                (
                    *key,
                    *old.get(key, (None, None)),
                    *new.get(key, (None, None)),
                    change,
                ),
            )
        )


def test_delivery_is_atomic_on_failure_and_idempotent_on_retry(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    with stopping_before_commit(monkeypatch, "answer_changes"), pytest.raises(Stopped):
        apply_delivery(spark, odd_dir, out_dir)
    for name in ("games", "user_items", "reviews"):
        assert_same_rows(Tables(spark, out_dir).read(name), read_table(odd_dir, name))

    merged_dir = write_reference_merge(odd_dir, tmp_path / "merged")
    expected = list(reference_changes(odd_dir, merged_dir))
    for _ in range(2):
        assert_same_rows(apply_delivery(spark, odd_dir, out_dir), expected)
    tables = Tables(spark, out_dir)
    assert_matches_sql(
        tables.read("reviews").drop("loaded_at"),
        merged_dir,
        "SELECT * EXCLUDE (loaded_at) FROM reviews",
    )
    assert_matches_sql(
        tables.read("interactions"), merged_dir, answers_sql.INTERACTIONS
    )
    assert (
        versions(out_dir, "release"),
        versions(out_dir, "release/tables/reviews"),
    ) == (2, 2)


def test_incremental_delivery_writes_only_tables_downstream_of_its_dumps(
    spark, odd_dir, tmp_path, out_dir
):
    data_dir = shutil.copytree(
        odd_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("library_dump*", "game_dump*"),
    )

    def get_table_dirs():
        release = Tables(spark, out_dir).release
        return {name: set(release.table(name).folders()) for name in release.versions}

    def apply_dump(dump_name):
        """Apply a delivery of the dump and return the names of the appended and the rewritten tables."""
        dirs_before = get_table_dirs()
        apply_delivery(
            spark,
            write_table(data_dir, dump_name, read_table(odd_dir, dump_name)),
            out_dir,
        )
        changed = {
            name: dirs
            for name, dirs in get_table_dirs().items()
            if dirs != dirs_before[name]
        }
        appended = {name for name, dirs in changed.items() if dirs > dirs_before[name]}
        return appended, changed.keys() - appended - {
            "answer_changes",
            "interaction_games",
        }

    lines = sorted(read_table(odd_dir, "review_dump"), key=lambda row: row["line_no"])
    apply_delivery(
        spark, write_table(data_dir, "review_dump", lines[: len(lines) // 2]), out_dir
    )
    genre_tables = {"peak_year_by_genre", "top_user_by_genre"}
    assert apply_dump("game_dump") == (
        set(),
        {"games", "interactions", *ANSWER_SPECS} - {"sentiment_by_year"},
    )
    assert apply_dump("review_dump") == (
        {"reviews", "interactions"},
        ANSWER_SPECS.keys() - genre_tables,
    )
    assert apply_dump("library_dump") == (
        set(),
        {"user_items", "least_recommended_by_year", *genre_tables},
    )

    merged_dir = write_reference_merge(odd_dir, tmp_path / "merged")
    tables = Tables(spark, out_dir)
    assert_matches_sql(
        tables.read("interactions"), merged_dir, answers_sql.INTERACTIONS
    )
    assert_matches_sql(
        union_answers({name: tables.read(name) for name in ANSWER_SPECS}),
        merged_dir,
        answers_sql.ALL_ANSWERS,
    )


def test_changed_descriptions_include_only_reviewed_games(spark):
    schema = "item_id bigint, price double, labels array<string>"
    old_df = spark.createDataFrame(
        [(1, None, ["a"]), (2, 1.0, ["a"]), (3, 1.0, []), (5, 1.0, [])], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, ["a"]), (2, 1.0, ["b"]), (4, 1.0, []), (5, 2.0, [])], schema
    )
    reviews_df = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (4,), (None,)], "item_id bigint"
    )
    assert_same_rows(
        find_changed_descriptions(reviews_df, old_df, new_df),
        [{"item_id": item_id} for item_id in (2, 3, 4)],
    )


def test_rejects_delivery_without_dumps(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError, match="none of review_dump"):
        apply_delivery(spark, str(tmp_path), out_dir)


def test_release_serves_all_seven_endpoints_without_source_tables(
    spark, odd_dir, tmp_path, out_dir
):
    training_config = Training(iterations=1)
    actual = records(
        serving.serve_request_log(spark, odd_dir, out_dir, training=training_config)
    )
    request_log = read_table(odd_dir, "api_requests")
    empty_response = dict(found=False, subject=None, entries=[], user_titles=[])
    expected = {
        row["request_id"]: {key: row[key] for key in ("request_id", "endpoint")}
        | empty_response
        for row in request_log
    }
    for row in run_sql(odd_dir, answers_sql.ANSWERED_REQUESTS).to_pylist():
        expected[row["request_id"]] |= row
    for row in run_sql(odd_dir, similar_games_sql.ANSWERED_ITEM_REQUESTS).to_pylist():
        if row["item_id"] is not None:
            entries = [
                dict(entry=rank, name=title, amount=None)
                for rank, title in enumerate(row["titles"], 1)
            ]
            expected[row["request_id"]] |= dict(
                found=True, subject=str(row["item_id"]), entries=entries
            )
    user_requests_df = (
        Tables(spark, odd_dir)
        .read("api_requests")
        .filter("endpoint = 'recommend_for_user'")
    )
    for row in records(answer_batch(out_dir, "recommend_for_user", user_requests_df)):
        expected[row["request_id"]] |= dict(
            found=row["found"], subject=row["user_id"], user_titles=row["titles"]
        )
    assert_same_rows(actual, expected.values())
    assert any(row["user_titles"] for row in actual)

    serving.publish_release(
        Tables(spark, odd_dir), Tables(spark, out_dir), training_config
    )
    assert versions(out_dir, "release") == 1
    log_only_dir = write_table(tmp_path / "log", "api_requests", request_log)
    assert_same_rows(
        serving.answer_request_log(spark, log_only_dir, release_dir=out_dir), actual
    )


def test_missing_release_raises_descriptive_error(spark, odd_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="no complete release"):
        serving.answer_request_log(spark, odd_dir, release_dir=out_dir)
