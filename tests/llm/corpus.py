"""Small synthetic test corpora and helpers shared by the brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "no\xa0break\u2003space",
    "\0 \x1c😀 É é",
    "x" * 70_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "variant",
    "key",
    "start",
    "words",
    "count",
    "rank",
    "cut",
    "left",
    "_salt",
    "_slot",
    "a.b",
)


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [
        f"{'w' * (1 + word_id % 11)}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced by new ones."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.randrange(10**9)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows: Iterable[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and with ``output_cols``."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*CLASHING_NAMES, *output_cols)]
    )


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"mine"}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [dict(start=start, stop=stop) for start, stop in zip(starts, stops)]


def only(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
