"""Test streaming jobs with out-of-order input, mid-batch failures and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playlens.jobs import answers_sql, pages_sql, sentiment_sql
from playlens.sources.tables import Tables
from playlens.streaming import jobs, jobs_sql
from playlens.streaming.arrivals import FileSource
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    stopping_before_commit,
    write_table,
)


@pytest.fixture
def run_with_a_stop(spark, odd_dir, tmp_path, out_dir, monkeypatch):
    """Run a job on empty input, then on two files with a failure in the second batch, then restart with a third."""

    def run(job, source_table, last_table):
        rows = read_table(odd_dir, source_table)
        source = FileSource(str(tmp_path / "arrivals"), files_per_batch=1)
        (tmp_path / "arrivals").mkdir()
        assert job(spark, odd_dir, out_dir, arrivals=source).isEmpty()
        for file_index in (2, 1):
            write_table(
                source.folder,
                source_table,
                rows[file_index::3],
                f"{file_index}.parquet",
            )
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with stopping_before_commit(monkeypatch, last_table, 3), expect_failure:
            job(spark, odd_dir, out_dir, arrivals=source)
        write_table(source.folder, source_table, rows[::3], "0.parquet")
        return job(spark, odd_dir, out_dir, arrivals=source)

    return run


def test_late_arriving_earlier_line_replaces_existing_review(
    spark, run_with_a_stop, odd_dir, out_dir
):
    dump = read_table(odd_dir, "review_dump")
    cleaned_df = run_with_a_stop(
        jobs.stream_clean_reviews, "review_dump", "clean_reviews"
    )
    assert_same_rows(cleaned_df, by_hand.clean_reviews(dump))
    invalid_count = len(dump) - len(list(by_hand.parse_valid_lines(dump, "reviews")))
    assert (
        Tables(spark, out_dir).read("quarantine/arriving_reviews").count()
        == invalid_count
    )


def test_reviews_are_labelled_and_counted_exactly_once(
    spark, run_with_a_stop, odd_dir, out_dir
):
    counts_df = run_with_a_stop(
        jobs.stream_review_sentiment, "reviews", "yearly_sentiment"
    )
    assert_matches_sql(counts_df, odd_dir, jobs_sql.YEARLY_SENTIMENT)
    assert_matches_sql(
        Tables(spark, out_dir).read("labelled_reviews"),
        odd_dir,
        sentiment_sql.LABELLED_REVIEWS,
    )


def test_top_games(run_with_a_stop, odd_dir):
    ranking_df = run_with_a_stop(
        jobs.stream_top_games_by_year, "reviews", "top_games_by_year"
    )
    assert_matches_sql(ranking_df, odd_dir, answers_sql.TOP_GAMES_BY_YEAR)


def test_genre_playtime(run_with_a_stop, odd_dir):
    totals_df = run_with_a_stop(
        jobs.stream_genre_playtime, "user_items", "genre_totals"
    )
    assert_matches_sql(totals_df, odd_dir, answers_sql.PLAYTIME_BY_GENRE_YEAR)


def test_late_arriving_stale_fetch_is_ignored(run_with_a_stop, odd_dir):
    attributes_df = run_with_a_stop(
        jobs.stream_page_updates, "store_pages", "page_attributes"
    )
    assert_matches_sql(attributes_df, odd_dir, pages_sql.PAGE_FIELDS_AND_PRICES)


@pytest.mark.parametrize("last_table", ["answered_requests", "hourly_traffic"])
def test_requests_are_deduplicated_across_batches(
    spark, run_with_a_stop, odd_dir, out_dir, last_table
):
    traffic_df = run_with_a_stop(
        jobs.stream_answer_requests, "api_requests", last_table
    )
    assert_matches_sql(traffic_df, odd_dir, jobs_sql.HOURLY_TRAFFIC)
    answered_df = (
        Tables(spark, out_dir)
        .read("answered_requests")
        .drop("requested_at", "argument")
    )
    assert_matches_sql(answered_df, odd_dir, answers_sql.ANSWERED_REQUESTS)
    assert list(
        Path(out_dir, "progress", "answer_requests", "state").rglob("*.changelog")
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_live_files_are_processed_after_replay_regardless_of_age(
    spark, odd_dir, tmp_path, out_dir
):
    reviews = read_table(odd_dir, "reviews")
    history_dir = write_table(tmp_path / "history", "reviews", reviews[::2])
    jobs.stream_top_games_by_year(spark, history_dir, out_dir)
    live_dir = write_table(tmp_path / "inbox", "reviews", reviews[1::2])
    os.utime(f"{live_dir}/reviews.parquet", (1e9, 1e9))
    ranking_df = jobs.stream_top_games_by_year(
        spark, history_dir, out_dir, arrivals=FileSource(live_dir)
    )
    assert_matches_sql(ranking_df, odd_dir, answers_sql.TOP_GAMES_BY_YEAR)


def test_second_replay_ingests_newly_added_rows(spark, odd_dir, tmp_path, out_dir):
    rows = read_table(odd_dir, "user_items")
    write_table(tmp_path / "data", "games", read_table(odd_dir, "games"))
    for snapshot_rows in (rows[::2], rows + rows[:50]):
        data_dir = write_table(tmp_path / "data", "user_items", snapshot_rows)
        totals_df = jobs.stream_genre_playtime(spark, data_dir, out_dir)
        assert_matches_sql(totals_df, data_dir, answers_sql.PLAYTIME_BY_GENRE_YEAR)
    with pytest.raises(ValueError, match="lost or changed rows"):
        jobs.stream_genre_playtime(
            spark, write_table(data_dir, "user_items", rows), out_dir
        )
