"""Tests for searching an index with so many blocks that partial top-k lists per block group would exceed the input size."""

import pytest
from pyspark.sql import functions as F

from playlens.operators.sparse_search import challengers, most_similar
from playlens.operators.tiles import SearchLimits
from tests.measures import track_shuffled_rows
from tests.support import assert_same_rows, settings
from tests.test_search import best, make_sparse_tables
from tests.test_sparse_at_scale import make_vectors_with_common_terms


@pytest.mark.parametrize("search", [most_similar, challengers])
def test_shuffles_at_most_four_top_k_lists_per_query_regardless_of_block_count(
    spark, monkeypatch, search
):
    vectors = make_vectors_with_common_terms(960)
    shuffle_counts = track_shuffled_rows(monkeypatch, "score")
    queries, entries = make_sparse_tables(spark, vectors)
    queries = queries.filter("query < 15").withColumn(
        "score", F.lit(None).cast("double")
    )
    # Use one input split per stored block so the number of index shards does not depend on the core count.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        actual = search(queries, entries, 5, limits=SearchLimits(0, 20))
    assert_same_rows(actual, best(vectors[:15] @ vectors.T, range(960), 5))
    assert sum(shuffle_counts) <= 4 * 5 * 15
