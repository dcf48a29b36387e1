"""Tests for collocation scores and the word cloud that ranks phrases alongside single words."""

from decimal import Decimal

import pytest

from playlens.jobs import exploration_sql
from playlens.jobs.exploration import review_collocations
from playlens.plans.words import log_likelihood_ratio
from playlens.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    evaluate,
    read_table,
    collect_sorted_tuples,
    write_table,
)


def reference_log_likelihood_ratio(n, a, b, total):
    cells = [
        (n, a, b),
        (a - n, a, total - b),
        (b - n, total - a, b),
        (total - a - b + n, total - a, total - b),
    ]
    if total in (a, b):
        return 0.0
    terms = [
        cell * (Decimal(cell * total) / (row_sum * col_sum)).ln()
        for cell, row_sum, col_sum in cells
        if cell > 0
    ]
    return float(2 * sum(terms))


def write_reviews(data_dir, *texts):
    write_table(data_dir, "stop_words", [dict(token="the")])
    return write_table(
        data_dir,
        "reviews",
        [dict(review_id=i, review=text) for i, text in enumerate(texts)],
    )


def test_log_likelihood_ratio_is_numerically_stable_for_large_counts(spark):
    tables = [
        (5, 5, 5, 100),
        (1, 900, 900, 2000),
        (30, 90, 90, 100),
        (9, 10, 10, 10),
        (3, 10**4, 10**5, 10**13),
    ]
    counts = [list(map(float, table)) for table in tables]
    actual = evaluate(
        spark,
        lambda table: log_likelihood_ratio(*[table[i] for i in range(4)]),
        counts,
        "array<double>",
    )
    assert actual == pytest.approx(
        [reference_log_likelihood_ratio(*table) for table in tables], rel=1e-11
    )


def test_phrases_reduce_both_word_counts_and_do_not_span_stop_words(
    spark, tmp_path, out_dir
):
    texts = (
        ["Open WORLD"] * 20
        + ["open the world", "open 3 world", "world", None]
        + ["spam spam spam"] * 15
    )
    data_dir = write_reviews(tmp_path, *texts, *[f"word{i}" for i in range(300)])
    actual = collect_sorted_tuples(
        review_collocations(spark, data_dir, out_dir).drop("score")
    )
    assert actual == [("open", "world", 20, 2), ("spam", "spam", 30, 1)]
    word_cloud = collect_sorted_tuples(Tables(spark, out_dir).read("word_cloud"))
    top_terms = [("spam spam", 30), ("open world", 20), ("world", 3), ("open", 2)]
    assert word_cloud[:4] == [
        (rank, term, n, n / 30) for rank, (term, n) in enumerate(top_terms, 1)
    ]
    assert len(word_cloud) == 200


def test_single_word_vocabulary_yields_no_phrases(spark, tmp_path):
    assert review_collocations(spark, write_reviews(tmp_path, "gg " * 500)).isEmpty()


def test_output_tables_are_ranked(spark, medium_dir, out_dir, as_if_large):
    assert_matches_sql(
        review_collocations(spark, medium_dir, out_dir),
        medium_dir,
        exploration_sql.PHRASES,
    )
    assert_matches_sql(
        Tables(spark, out_dir).read("word_cloud"),
        medium_dir,
        exploration_sql.WORD_CLOUD,
    )
    phrases = sorted(
        read_table(out_dir, "phrases"),
        key=lambda row: (-row["score"], row["word1"], row["word2"]),
    )
    assert [row["rank"] for row in phrases] == list(range(1, len(phrases) + 1))
    assert phrases
