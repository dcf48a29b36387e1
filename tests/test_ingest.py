"""Tests for ingesting dumps into clean datasets and answer tables, checked against reference implementations."""

import gzip
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.ml.feature import StopWordsRemover

from playlens.jobs import (
    answers_sql,
    ingest,
    ingest_sql,
    recommender,
    recommender_sql,
    sentiment_sql,
    similar_games,
    similar_games_sql,
)
from playlens.jobs.answers import build_answer_tables
from playlens.jobs.rebuild import rebuild_from_dumps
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
    collect_sorted_tuples,
    versions,
    write_table,
)


def bad_lines(dump, array_field):
    valid_line_nos = {
        line_no for line_no, _, _ in by_hand.parse_valid_lines(dump, array_field)
    }
    return [row for row in dump if row["line_no"] not in valid_line_nos]


def test_flatten_review_dump(spark, odd_dir):
    expected = by_hand.flatten_reviews(read_table(odd_dir, "review_dump"))
    assert_same_rows(ingest.flatten_review_dump(spark, odd_dir), expected)


def test_clean_reviews_writes_csv_and_quarantine_idempotently(spark, odd_dir, out_dir):
    dump = read_table(odd_dir, "review_dump")
    output_tables = Tables(spark, out_dir)
    expected = by_hand.clean_reviews(dump)
    for _ in range(2):
        assert_same_rows(ingest.clean_reviews(spark, odd_dir, out_dir), expected)
    assert_same_rows(
        output_tables.read("reviews"),
        [row | {"user_id": row["user_id"] or None} for row in expected],
    )
    quarantined = [row | {"issue": "bad_line"} for row in bad_lines(dump, "reviews")]
    assert_same_rows(output_tables.read("quarantine/review_dump"), quarantined)


def test_clean_user_items(spark, odd_dir):
    assert_same_rows(
        ingest.clean_user_items(spark, odd_dir),
        by_hand.user_items(read_table(odd_dir, "library_dump")),
    )


def test_reads_dumps_from_text_and_gzip_files(spark, odd_dir, tmp_path, out_dir):
    def read_dump_lines(name):
        return [
            row["line"] or ""
            for row in sorted(read_table(odd_dir, name), key=lambda row: row["line_no"])
        ]

    (tmp_path / "review_dump.json").write_bytes(
        "\r\n".join(read_dump_lines("review_dump")).encode()
    )
    (tmp_path / "game_dump.json.gz").write_bytes(
        gzip.compress("\n".join(read_dump_lines("game_dump")).encode())
    )
    dump_rows = [
        dict(line_no=line_no, line=line)
        for line_no, line in enumerate(read_dump_lines("review_dump"), 1)
    ]
    assert_same_rows(
        ingest.clean_reviews(spark, str(tmp_path)), by_hand.clean_reviews(dump_rows)
    )
    games = ingest.clean_games(spark, str(tmp_path), out_dir, pages_dir=odd_dir)
    assert_matches_sql(games, odd_dir, ingest_sql.CLEAN_GAMES)
    assert {
        row.issue
        for row in Tables(spark, out_dir).read("quarantine/game_dump").collect()
    } == {"bad_line", "no_id"}


def test_quarantines_line_truncated_inside_multibyte_character(
    spark, tmp_path, out_dir
):
    # A synthetic line and a deliberately truncated copy of it.
    valid_line = "{'user_id': 'a', 'reviews': [{'review': 'é'}]}".encode()
    (tmp_path / "review_dump.txt").write_bytes(valid_line[:-5] + b"\n" + valid_line)
    assert collect_sorted_tuples(
        ingest.clean_reviews(spark, str(tmp_path), out_dir).select("line_no", "review")
    ) == [(2, "é")]
    assert [
        row["line"][-1]
        for row in records(Tables(spark, out_dir).read("quarantine/review_dump"))
    ] == ["\ufffd"]


def test_validate_dumps(spark, odd_dir, out_dir):
    issues = records(ingest.validate_dumps(spark, odd_dir, out_dir))
    expected = Counter()
    for name, array_field in (("review_dump", "reviews"), ("library_dump", "items")):
        dump = read_table(odd_dir, name)
        expected.update(
            (name, row["line_no"], "bad_line") for row in bad_lines(dump, array_field)
        )
        for line_no, user, elements in by_hand.parse_valid_lines(dump, array_field):
            expected[name, line_no, "no_user"] += user is None
            for element in elements:
                expected[name, line_no, "bad_item_id"] += (
                    by_hand.parse_id(by_hand.typed(element, "item_id", str)) is None
                )
                has_invalid_date = (
                    by_hand.parse_date(by_hand.typed(element, "posted", str)) is None
                )
                expected[name, line_no, "bad_date"] += (
                    array_field == "reviews" and has_invalid_date
                )
    actual = {
        (row["dump"], row["line_no"], row["issue"]): row["n_records"] for row in issues
    }
    assert {
        key: count for key, count in actual.items() if key[0] != "game_dump"
    } == +expected

    lines = {
        name: {row["line_no"]: row["line"] for row in read_table(odd_dir, name)}
        for name in ingest.DUMPS
    }
    game_issues = {
        line_no: issue for dump, line_no, issue in actual if dump == "game_dump"
    }
    retained_line_nos = run_sql(odd_dir, ingest_sql.DEDUPLICATED_GAMES)[
        "line_no"
    ].to_pylist()
    assert game_issues.keys() == lines["game_dump"].keys() - retained_line_nos
    assert [game_issues[10_000 + 7 * n] for n in (1, 4, 9, 10)] == [
        "duplicate_id",
        "no_id",
        "sparse",
        "bad_line",
    ]

    quarantine = Tables(spark, out_dir).read("quarantine/validation").collect()
    assert all(row.line == lines[row.dump][row.line_no] for row in quarantine)
    assert sorted(
        (row.dump, row.line_no, issue) for row in quarantine for issue in row.issues
    ) == sorted(actual)


def test_ingest_reconciles_line_counts_and_resumes_after_interruption(
    spark, odd_dir, out_dir, monkeypatch
):
    with stopping_before_commit(monkeypatch, "games"), pytest.raises(Stopped):
        ingest.ingest_all_dumps(spark, odd_dir, out_dir)
    assert not Tables(spark, out_dir).has("games")

    report = {
        name: counts
        for name, *counts in ingest.ingest_all_dumps(spark, odd_dir, out_dir).collect()
    }
    assert [versions(out_dir, name) for name in ingest.DATASETS] == [1, 1, 1]
    rules = {
        "reviews": ("reviews", by_hand.clean_reviews),
        "user_items": ("items", by_hand.user_items),
    }
    for name, (array_field, clean) in rules.items():
        dump = read_table(odd_dir, ingest.DATASETS[name].dump)
        n_records = sum(
            len(elements)
            for _, _, elements in by_hand.parse_valid_lines(dump, array_field)
        )
        assert report[name] == [
            len(dump),
            len(bad_lines(dump, array_field)),
            n_records,
            len(clean(dump)),
        ]
    lines_read, n_invalid, n_valid, _ = report["games"]
    assert lines_read == n_invalid + n_valid == len(read_table(odd_dir, "game_dump"))
    assert_matches_sql(
        Tables(spark, out_dir).read("games"), odd_dir, ingest_sql.CLEAN_GAMES
    )


def test_rebuilds_only_datasets_whose_dump_changed(spark, small_dir, tmp_path, out_dir):
    for name in (*ingest.DUMPS, "store_pages"):
        data_dir = write_table(tmp_path / "data", name, read_table(small_dir, name))
    ingest.ingest_all_dumps(spark, data_dir, out_dir)
    write_table(data_dir, "library_dump", [{"line_no": 1, "line": "{'items': [{}]}"}])
    assert ("user_items", 1, 0, 1, 1) in collect_sorted_tuples(
        ingest.ingest_all_dumps(spark, data_dir, out_dir)
    )
    assert [versions(out_dir, name) for name in ("reviews", "user_items", "games")] == [
        1,
        2,
        1,
    ]


def test_missing_dump_fails_before_writing_output(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError, match="'library_dump' is missing"):
        ingest.ingest_all_dumps(
            spark, write_table(tmp_path / "data", "review_dump", []), out_dir
        )
    assert not Path(out_dir).exists()


def test_column_type_mismatch_fails_before_writing_answer_tables(
    spark, odd_dir, tmp_path, out_dir
):
    tables = Tables(spark, shutil.copytree(odd_dir, tmp_path / "data"))
    tables.versioned("reviews").replace(
        tables.read("reviews").selectExpr(
            "* EXCEPT (posted)", "string(posted) AS posted"
        )
    )
    with pytest.raises(ValueError, match="posted should be date but is string"):
        build_answer_tables(spark, tables.root, out_dir)
    assert not Path(out_dir).exists()


def test_resumed_rebuild_matches_reference_results(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    cleaned_dir = shutil.copytree(odd_dir, tmp_path / "cleaned")
    reviews = by_hand.clean_reviews(read_table(odd_dir, "review_dump"))
    write_table(
        cleaned_dir, "games", run_sql(odd_dir, ingest_sql.CLEAN_GAMES).to_pylist()
    )
    write_table(
        cleaned_dir,
        "user_items",
        by_hand.user_items(read_table(odd_dir, "library_dump")),
    )
    write_table(
        cleaned_dir,
        "reviews",
        [row | {"review_id": review_id} for review_id, row in enumerate(reviews, 1)],
    )
    write_table(
        cleaned_dir,
        "reviews",
        run_sql(cleaned_dir, sentiment_sql.LABELLED_REVIEWS).to_pylist(),
    )

    with stopping_before_commit(monkeypatch, "review_sentiment"), pytest.raises(
        Stopped
    ):
        rebuild_from_dumps(spark, odd_dir, out_dir)
    assert_matches_sql(
        rebuild_from_dumps(spark, odd_dir, out_dir),
        cleaned_dir,
        answers_sql.ALL_ANSWERS,
    )
    assert_matches_sql(
        Tables(spark, out_dir).read("interactions"),
        cleaned_dir,
        answers_sql.INTERACTIONS,
    )
    assert [
        versions(out_dir, name) for name in (*ingest.DATASETS, "review_sentiment")
    ] == [1, 1, 1, 1]

    assert_matches_sql(
        recommender.positive_pairs(spark, out_dir),
        cleaned_dir,
        recommender_sql.POSITIVE_PAIRS,
    )
    write_table(
        cleaned_dir,
        "stop_words",
        [{"token": word} for word in StopWordsRemover.loadDefaultStopWords("english")],
    )
    assert_matches_sql(
        similar_games.recommend_similar_items(spark, out_dir),
        cleaned_dir,
        similar_games_sql.SIMILAR_ITEMS,
    )
