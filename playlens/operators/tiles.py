"""Distributed search that partitions queries and index entries into tiles of bounded size.

The query and entry schemas are described in ``blocks``. All searches return ``(query, rank, entry, score)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from playlens.operators.blocks import tie_margin
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import top_n_per_group
from playlens.operators.sampling import sample_exactly
from playlens.operators.sizing import spread
from playlens.operators.standings import Block
from playlens.sources.scratch import materialize

BlockFactory = Callable[[pa.Table], Block]

# Number of queries used to measure the recall of an approximate search against exact results.
RECALL_SAMPLE_SIZE = 1000

_QUERY_COLUMNS = ("query", "vector", "wanted", "bar", "excluded", "below")


class SearchLimits(NamedTuple):
    """The maximum number of vector elements to broadcast, and the rows per tile side for larger indexes."""

    broadcast_elements: int = 2**21
    block_rows: int = 2048


def index_size(entries: DataFrame) -> tuple[int, int]:
    """Return the number of entries and the total number of vector elements."""
    n_entries, n_elements = entries.agg(F.count("*"), F.sum(F.size("vector"))).first()
    return n_entries, n_elements or 0


def limit_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` of the distinct entries that share a vector, since the rest can never rank in the top k."""
    # Sorting by the hash first avoids most full vector comparisons.
    hashed = entries.withColumn("hash", F.xxhash64("vector"))
    return top_n_per_group(hashed, ["hash", "vector"], ["entry"], k).select(
        "entry", "hash", "vector"
    )


def search_broadcast(
    queries: DataFrame, entries: pa.Table, make_block: BlockFactory
) -> DataFrame:
    """Broadcast ``entries`` as one block and search it in each query partition. The caller must bound its size."""
    spark = queries.sparkSession
    schema = hit_schema(queries)
    if not entries.num_rows:
        return spark.createDataFrame([], schema)
    broadcast_entries = spark.sparkContext.broadcast(entries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = make_block(broadcast_entries.value)
        for batch in batches:
            yield from block.search(batch)

    return spread(queries.select(query_columns(queries))).mapInArrow(search, schema)


def search_tiles(
    queries: DataFrame,
    entries: DataFrame,
    tile_keys: Sequence[str],
    make_block: BlockFactory,
) -> DataFrame:
    """Cogroup queries and entries by ``tile_keys`` and search each tile. Ranks are local to the tile."""
    schema = hit_schema(queries)
    arrow_schema = to_arrow_schema(schema)

    def search(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        if not tile_queries.num_rows or not tile_entries.num_rows:
            return arrow_schema.empty_table()
        block = make_block(tile_entries)
        return pa.Table.from_batches(
            [
                hits
                for batch in tile_queries.to_batches()
                for hits in block.search(batch)
            ]
        )

    # Alias the keys to avoid ambiguous column references when both sides derive from the same table.
    keyed_queries = queries.select(
        F.struct(*tile_keys).alias("query_tile"), *query_columns(queries)
    )
    keyed_entries = entries.select(
        F.struct(*tile_keys).alias("entry_tile"),
        "entry",
        F.col("vector").alias("vector"),
    )
    return (
        keyed_queries.groupBy("query_tile")
        .cogroup(keyed_entries.groupBy("entry_tile"))
        .applyInArrow(search, schema)
    )


def search_buckets(
    queries: DataFrame,
    entries: DataFrame,
    make_block: BlockFactory,
    block_rows: int,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Search all entries in the same ``bucket`` as each query, regardless of bucket size.

    Both sides of a bucket are hashed into blocks of about ``block_rows`` rows. Each pair of query block and entry
    block forms its own tile, so a skewed bucket is split into many normal-sized tasks.
    """
    bucket_rows = queries.select("bucket", F.lit(True).alias("asks")).union(
        entries.select("bucket", F.lit(False))
    )
    block_counts = bucket_rows.groupBy("bucket").agg(
        F.ceil(F.count_if("asks") / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(~F.col("asks")) / block_rows).alias("entry_blocks"),
    )
    block_counts = materialize(
        block_counts.where((F.col("query_blocks") > 0) & (F.col("entry_blocks") > 0))
    )

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, row_hash: Column
    ) -> DataFrame:
        return (
            lookup_join(df, block_counts, "bucket")
            .withColumn(f"{side}_block", F.pmod(row_hash, F.col(f"{side}_blocks")))
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
            )
        )

    tiled_queries = assign_tiles(queries, "query", "entry", F.xxhash64("query"))
    tiled_entries = assign_tiles(
        entries, "entry", "query", F.xxhash64("entry", "vector")
    )
    if exclude is not None:
        tiled_queries = with_exclusions(
            tiled_queries,
            tiled_entries.where(F.col("query_block") == 0),
            exclude,
            ["bucket", "entry_block"],
        )
    return search_tiles(
        tiled_queries,
        tiled_entries,
        ["bucket", "query_block", "entry_block"],
        make_block,
    )


def with_exclusions(
    queries: DataFrame,
    entries: DataFrame,
    exclude: DataFrame,
    block: Sequence[str] = (),
) -> DataFrame:
    """Add an ``excluded`` array to dense queries from the ``(query, entry)`` pairs in ``exclude``.

    Only IDs present in ``entries`` are listed.
    """
    entry_ids = entries.select(*block, F.explode("entry").alias("entry")).distinct()
    per_block = lookup_join(exclude, entry_ids, "entry").groupBy("query", *block)
    exclusions = per_block.agg(F.collect_set("entry").alias("excluded"))
    return materialize(queries.join(exclusions, ["query", *block], "left"))


def top_k_hits(hits: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """Deduplicate hits across tiles and return the top ``k`` entries per query."""
    scores = (
        hits.repartition("query")
        .groupBy("query", "entry")
        .agg(F.max("score").alias("score"))
    )
    score = F.col("score") if decimals is None else F.round("score", decimals)
    return top_n_per_group(scores, ["query"], [score.desc(), "entry"], k).select(
        "query", "rank", "entry", "score"
    )


def with_raised_thresholds(
    queries: DataFrame, top_hits: DataFrame, k: int, decimals: int | None
) -> DataFrame:
    """Raise the threshold (``bar``) of each query that already has ``k`` hits to just below its k-th score."""
    threshold = F.col("score") - tie_margin(F.abs("score"), decimals)
    with_kth_score = queries.join(
        top_hits.where(F.col("rank") == k).select("query", "score"), "query", "left"
    )
    return with_kth_score.withColumn("bar", F.greatest("bar", threshold)).drop("score")


def sample_recall_queries(queries: DataFrame) -> DataFrame:
    """Sample the queries used to measure the recall of an approximate search."""
    return materialize(sample_exactly(queries, "query", RECALL_SAMPLE_SIZE, seed=0))


def measure_recall(
    approximate_hits: DataFrame, exact_hits: DataFrame, decimals: int | None = None
) -> float:
    """Return recall, counting an approximate hit as correct if it ties or exceeds its query's lowest exact score."""
    threshold = F.col("score") - tie_margin(F.abs("score"), decimals)
    cutoffs = exact_hits.groupBy("query").agg(F.min(threshold).alias("last"))
    n_exact = exact_hits.count()
    return (
        approximate_hits.join(cutoffs, "query")
        .where(F.col("score") >= F.col("last"))
        .count()
        / n_exact
        if n_exact
        else 1
    )


def query_columns(queries: DataFrame) -> list[str]:
    """Return the query columns that a block reads."""
    return [name for name in _QUERY_COLUMNS if name in queries.columns]


def hit_schema(queries: DataFrame) -> StructType:
    """Return the schema of the search results for ``queries``."""
    hit_fields = StructType.fromDDL("rank int, entry bigint, score double")
    return StructType(
        [StructField("query", queries.schema["query"].dataType), *hit_fields]
    )
