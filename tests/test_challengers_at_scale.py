"""Tests for finding which stored top-k lists to update when new entries exceed the broadcast limit."""

from pyspark.sql import functions as F

from playlens.operators.sparse_search import challengers
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize
from tests.measures import track_shuffled_rows
from tests.support import assert_same_rows
from tests.test_search import best, make_sparse_tables
from tests.test_sparse_at_scale import make_vectors_with_common_terms


def test_query_with_low_or_null_score_threshold_is_not_replicated(spark, monkeypatch):
    vectors = make_vectors_with_common_terms(400)
    shuffle_counts = track_shuffled_rows(monkeypatch, "vector")
    queries_df, entries_df = make_sparse_tables(spark, vectors)
    queries_df = queries_df.withColumn("score", F.when(F.col("query") % 2 == 0, 0.6))
    result_df = materialize(
        challengers(queries_df, entries_df, 5, limits=SearchLimits(0, 100))
    )
    expected = best(
        vectors @ vectors.T,
        range(400),
        5,
        lambda query, entry, score: query % 2 or score >= 0.6,
    )
    assert_same_rows(result_df, expected)
    assert sum(shuffle_counts) <= 3 * 400
