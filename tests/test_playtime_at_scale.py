"""Tests that task sizes stay bounded when per-user aggregates outnumber the input library rows."""

import pytest
from pyspark.sql import functions as F

from playlens.plans import playtime
from tests.support import count_shuffled_rows


@pytest.fixture
def libraries(spark, monkeypatch):
    """Create 3,000 users who each own two games with three genres, and set the task size to 200 library rows."""
    monkeypatch.setattr(playtime, "LIBRARY_ROWS_PER_TASK", 200, raising=False)
    column_exprs = (
        "id % 2 AS id",
        "'Game' AS item_name",
        "id DIV 2 AS playtime_forever",
        "string(id DIV 2) AS user_id",
    )
    games = spark.range(2).selectExpr(
        "id", "array('A', 'B', 'C') AS genres", "DATE '2010-01-01' AS release_date"
    )
    return spark.range(6000).selectExpr(*column_exprs), games


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_yearly_totals_use_bounded_partitions_and_are_not_shuffled(libraries):
    totals = playtime.playtime_by_user_genre(*libraries)
    assert sorted(totals.collect()) == sorted(
        (genre, str(n), 2010, 2 * n) for genre in "ABC" for n in range(3000)
    )
    assert count_shuffled_rows(totals, "genre") == 0
    assert max_partition_rows(totals) <= 3 * 200
