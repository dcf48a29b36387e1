"""Tests that incremental loads are correct, idempotent and recoverable after an interruption."""

from datetime import datetime

import pytest

from playlens.jobs import answers_sql, loads, loads_sql
from playlens.sources.tables import Tables
from tests import by_hand
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_table,
    records,
    stopping_before_commit,
    versions,
    write_table,
)


def test_catalog_upsert_is_atomic_and_idempotent(spark, odd_dir, out_dir, monkeypatch):
    output_tables = Tables(spark, out_dir)
    with stopping_before_commit(monkeypatch, "games", 2), pytest.raises(Stopped):
        loads.upsert_catalog(spark, odd_dir, out_dir)
    assert_same_rows(output_tables.read("games"), read_table(odd_dir, "games"))

    first_actions, second_actions = (
        {row.action for row in loads.upsert_catalog(spark, odd_dir, out_dir).collect()}
        for _ in range(2)
    )
    assert (first_actions, second_actions) == (
        {"kept", "unchanged", "updated", "inserted"},
        {"kept", "unchanged"},
    )
    assert_matches_sql(
        output_tables.read("games"),
        odd_dir,
        f"SELECT * EXCLUDE (action) FROM ({loads_sql.MERGED_CATALOG})",
    )


def test_incoming_libraries_replace_existing_libraries(spark, odd_dir, out_dir):
    expected = by_hand.replace_libraries(
        read_table(odd_dir, "user_items"), read_table(odd_dir, "library_dump")
    )
    assert "7" not in {row["user_id"] for row in expected}
    for _ in range(2):
        assert_same_rows(
            loads.replace_user_libraries(spark, odd_dir, out_dir), expected
        )


def test_appends_only_new_reviews_exactly_once(spark, odd_dir, out_dir, monkeypatch):
    existing_reviews = read_table(odd_dir, "reviews")
    max_id = max(row["review_id"] for row in existing_reviews)
    expected = by_hand.find_new_reviews(
        existing_reviews, read_table(odd_dir, "review_dump")
    )

    with stopping_before_commit(monkeypatch, "reviews", 2), pytest.raises(Stopped):
        loads.append_new_reviews(spark, odd_dir, out_dir)
    assert_same_rows(loads.append_new_reviews(spark, odd_dir, out_dir), expected)
    assert loads.append_new_reviews(spark, odd_dir, out_dir).isEmpty()

    output_rows = records(Tables(spark, out_dir).read("reviews"))
    assert_same_rows(
        [row for row in output_rows if row["review_id"] <= max_id], existing_reviews
    )
    assert [
        row["sentiment_analysis"] for row in output_rows if row["review_id"] > max_id
    ] == [None] * len(expected)


def test_sentiment_counts_resume_after_interruption_without_reprocessing_loads(
    spark, odd_dir, out_dir, monkeypatch
):
    with stopping_before_commit(monkeypatch, "sentiment_counts", 3), pytest.raises(
        Stopped
    ):
        loads.refresh_sentiment_counts(spark, odd_dir, out_dir)
    for _ in range(2):
        changes = loads.refresh_sentiment_counts(spark, odd_dir, out_dir)
        assert_matches_sql(changes, odd_dir, loads_sql.SENTIMENT_COUNT_CHANGES)
    assert (
        versions(out_dir, "sentiment_counts")
        == changes.select("load_year").distinct().count()
    )
    assert_matches_sql(
        Tables(spark, out_dir).read("sentiment_by_year"),
        odd_dir,
        answers_sql.SENTIMENT_BY_YEAR,
    )


def test_sentiment_counts_include_late_arriving_rows(spark, odd_dir, tmp_path, out_dir):
    reviews = [
        row
        for row in read_table(odd_dir, "reviews")
        if row["loaded_at"].year in (2014, 2015)
    ]
    backdated = min(
        reviews,
        key=lambda row: (
            row["sentiment_analysis"] is None or not row["posted"],
            row["loaded_at"],
        ),
    )
    on_time_rows = [row for row in reviews if row is not backdated]
    initial_rows = [
        row for row in on_time_rows if row["loaded_at"] < datetime(2015, 7, 1)
    ]
    for source_rows, expected_versions in (
        (initial_rows, 2),
        (on_time_rows, 3),
        (reviews, 5),
    ):
        data_dir = write_table(tmp_path / "data", "reviews", source_rows)
        changes = loads.refresh_sentiment_counts(spark, data_dir, out_dir)
        assert_matches_sql(changes, data_dir, loads_sql.SENTIMENT_COUNT_CHANGES)
        assert versions(out_dir, "sentiment_counts") == expected_versions
