"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.schemas import TABLE_SCHEMAS
from playlens.sources import files

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def read_table(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_table(
    data_dir: str | Path, name: str, rows: Iterable[dict], file_name: str | None = None
) -> str:
    """Write ``rows`` as the input table ``name`` and return the directory. Missing columns are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(", "))
        ]
    )
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        Path(data_dir, file_name or f"{name}.parquet"),
    )
    return str(data_dir)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows match in any order, comparing floating-point columns within a tolerance."""

    def sort_key(row: dict) -> str:
        return repr(
            [
                f"{value:.6g}" if isinstance(value, float) else value
                for _, value in sorted(row.items())
            ]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} != {expected.column_names}"
    assert_same_rows(actual, expected.to_pylist())


def evaluate(spark, column_fn, values: Iterable, data_type: str = "string") -> list:
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Return the nodes of the physical plan executed when ``df`` was collected."""

    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = node.children()
        return [
            node,
            *[
                descendant
                for i in range(children.size())
                for descendant in flatten_plan(children.apply(i))
            ],
        ]

    return flatten_plan(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles containing ``column`` when ``df`` was collected."""
    shuffles = [
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    matching_shuffles = [
        node for node in shuffles if column in list(node.schema().fieldNames())
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(monkeypatch, table: str, version: int = 1):
    """Simulate a job failure after ``version`` of ``table`` is written but before it is committed."""
    original_create = files.create

    def create_or_fail(spark, path, content):
        if path.endswith(f"/{table}/_commits/{version:08d}.json"):
            raise Stopped(path)
        original_create(spark, path, content)

    with monkeypatch.context() as patcher:
        patcher.setattr(files, "create", create_or_fail)
        yield


def versions(data_dir: str | Path, table: str) -> int:
    return len(list(Path(data_dir, table, "_commits").glob("*.json")))
