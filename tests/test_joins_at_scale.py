"""Tests for joining fact tables that are too large for the session's shuffle partition count."""

import pytest
from pyspark.sql import functions as F

from playlens.operators import joins
from playlens.plans import playtime
from tests import test_playtime_at_scale
from tests.support import count_shuffled_rows, collect_sorted_tuples
from tests.test_playtime_at_scale import max_partition_rows

libraries = test_playtime_at_scale.libraries


@pytest.fixture
def small_tasks(as_if_large, monkeypatch):
    """Force shuffle joins with a target of 200 fact rows per task."""
    monkeypatch.setattr(joins, "FACTS_PER_TASK", 200, raising=False)


def test_library_catalog_join_has_bounded_partition_size(libraries, small_tasks):
    facts = playtime.genre_playtime(*libraries).filter(F.col("genre") == "A")
    assert max_partition_rows(facts) <= 3 * 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_repartitioned_lookup_join_matches_plain_join_with_single_shuffle(
    spark, small_tasks, how
):
    facts = spark.range(3000).selectExpr(
        "id", "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS key"
    )
    lookup = spark.range(1000).selectExpr("int(id DIV 2) AS key", "id AS value")
    joined = joins.lookup_join(facts, lookup, "key", how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        facts.join(lookup, "key", how)
    )
    assert count_shuffled_rows(joined, "id") <= 3000
    assert joined.rdd.getNumPartitions() == 3000 // 200
