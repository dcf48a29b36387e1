"""Top-k maximum inner product search over dense vectors.

A dot product is bounded by the product of the two norms. Each query is therefore scored first against a bounded number
of the highest-norm entries, which sets a threshold, and then only against entries whose norm is large enough to reach
it (see Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015). Learned
vectors vary widely in norm, so most queries terminate early. The rest scan the remaining entries in a ``ShardedIndex``.
If there are too many entries, they instead raise their thresholds using entries with a similar direction, and then
probe only the ``ConeIndex`` buckets that can still reach them. Each probe replicates the query, so a query that prunes
too few buckets falls back to the sharded scan.

The approximate search relies on queries with similar directions having similar results. An exact search builds a
shortlist for each of a sample of queries (the pivots), and every query is scored only against the shortlists of its
nearest pivots.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import l2_norm
from playlens.operators import prefilter, tiles
from playlens.operators.blocks import as_matrix
from playlens.operators.cones import ConeIndex
from playlens.operators.dense_blocks import DenseBlock
from playlens.operators.sampling import sample_exactly
from playlens.operators.shelves import ShardedIndex, block_count
from playlens.operators.sizing import spread
from playlens.operators.tiles import SearchLimits
from playlens.sources.scratch import materialize

# Up to this many blocks, scanning every block is faster than comparing a query with every cone.
MAX_BLOCKS_WITHOUT_CONES = 32

# The remaining entries are grouped into bands whose norms decrease by this ratio; the last band holds the rest.
_BAND_RATIO = 1.15
_LAST_BAND = 40

# The approximate search broadcasts at most this many pivot directions, and each query probes a few of them.
_MAX_DIRECTIONS = 2**15
_DIRECTIONS_PER_QUERY = 3

# Shortlists start with this many vectors and grow by this factor until the target recall is reached.
FIRST_SHORTLIST = 64
_SHORTLIST_GROWTH = 4


def top_dot_products(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    *,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the top ``k`` entries for each query as ``(query, rank, entry, score)``.

    The inputs are ``(query, vector)`` and ``(entry, vector)``. Entry ids are numeric, and an entry with several vectors
    gets its highest score. Scores are compared at ``decimals`` places, or exactly if it is None, and ties go to the
    smaller entry id. The ``(query, entry)`` pairs in ``exclude`` are skipped.
    """
    entries = (
        _group_by_vector(entries, k)
        if exclude is None
        else entries.select(F.array("entry").alias("entry"), "vector")
    )
    prepared_queries = _prepare_queries(queries, k)
    make_block = partial(DenseBlock, decimals=decimals)

    def search_block(block: pa.Table) -> DataFrame:
        if exclude is None:
            return tiles.search_broadcast(prepared_queries, block, make_block)
        entry_ids = queries.sparkSession.createDataFrame(block.select(["entry"]))
        return tiles.search_broadcast(
            tiles.with_exclusions(prepared_queries, entry_ids, exclude),
            block,
            make_block,
        )

    n_entries, n_elements = tiles.index_size(entries)
    if n_elements <= limits.broadcast_elements:
        return search_block(entries.toArrow())

    entries = entries.withColumn("length", l2_norm(F.col("vector")))
    high_norm_entries = _collect_longest_entries(
        entries, n_entries, share=limits.broadcast_elements / n_elements
    )
    cutoff_norm = high_norm_entries["length"][-1].as_py()
    top_hits = materialize(search_block(high_norm_entries))
    pending = materialize(
        _with_min_length(prepared_queries, top_hits, k, decimals).filter(
            F.col("needed") <= cutoff_norm
        )
    )
    min_required_norm = pending.agg(F.min("needed")).first()[0]
    if min_required_norm is None:
        return top_hits
    candidates = entries.filter(F.col("length").between(min_required_norm, cutoff_norm))

    def search_shards(probe_queries: DataFrame) -> DataFrame:
        sharded_index = ShardedIndex(
            candidates, block_count(*tiles.index_size(candidates), limits), limits
        )
        if exclude is not None:
            exclusions = prefilter.bloom_filter_rows(exclude, probe_queries, ["query"])
            probe_queries = tiles.with_exclusions(probe_queries, candidates, exclusions)
        return sharded_index.search(probe_queries, make_block)

    if block_count(n_entries, n_elements, limits) <= MAX_BLOCKS_WITHOUT_CONES:
        return _merge_top_hits(top_hits, search_shards(pending), k, decimals)

    cone_index = ConeIndex(
        materialize(candidates.withColumn("band", _length_band("length", cutoff_norm))),
        limits,
    )

    def search_cones(probe_queries: DataFrame) -> DataFrame:
        probes = probe_queries.withColumn("bucket", F.explode("buckets")).drop(
            "buckets"
        )
        return tiles.search_buckets(
            probes, cone_index.entries, make_block, limits.block_rows, exclude
        )

    bucketed_queries = materialize(
        pending.withColumn("buckets", cone_index.home_buckets())
    )
    top_hits = materialize(
        _merge_top_hits(top_hits, search_cones(bucketed_queries), k, decimals)
    )
    other_buckets = F.array_except(cone_index.promising_buckets(), "buckets")
    with_thresholds = spread(
        materialize(
            tiles.with_raised_thresholds(bucketed_queries, top_hits, k, decimals)
        )
    )
    routed = materialize(with_thresholds.withColumn("buckets", other_buckets))
    needs_scan = F.col("buckets").isNull()
    hits = search_cones(routed)
    if not routed.filter(needs_scan).isEmpty():
        hits = hits.unionByName(search_shards(routed.filter(needs_scan)))
    return _merge_top_hits(top_hits, hits, k, decimals)


def approximate_top_dot_products(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    recall: float,
    *,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Approximate ``top_dot_products``, growing the shortlists until a sample of the queries reaches ``recall``.

    Every query gets ``k`` entries if that many exist. A score is the dot product with one of the entry's vectors.
    """
    vectors = materialize(
        _group_by_vector(entries, k).withColumn("number", F.xxhash64("vector"))
    )
    prepared = materialize(_prepare_queries(queries, k))
    exact_sample = materialize(
        top_dot_products(
            tiles.sample_recall_queries(prepared), entries, k, limits=limits
        )
    )
    if exact_sample.isEmpty():
        return exact_sample

    sampled = sample_exactly(
        prepared, "query", min(_MAX_DIRECTIONS, math.isqrt(prepared.count())), seed=1
    )
    sampled = sampled.toArrow().sort_by("query")["vector"].combine_chunks()
    pivots = queries.sparkSession.createDataFrame(
        pa.table({"query": np.arange(len(sampled)), "vector": sampled})
    )
    probes = materialize(
        prepared.withColumn("bucket", F.explode(_nearest(prepared, as_matrix(sampled))))
    )
    # Add these vectors to every shortlist so that each has enough distinct entries.
    fallback = (
        vectors.select(F.explode("entry").alias("entry"), "number")
        .groupBy("entry")
        .agg(F.min("number"))
    )
    fallback = F.explode(
        F.lit(
            [vector_id for _, vector_id in fallback.orderBy("entry").limit(k).collect()]
        )
    )
    vector_entries = vectors.select(F.col("number").alias("entry"), "vector")

    shortlist_size = FIRST_SHORTLIST
    n_vectors = vectors.count()
    while True:
        candidates = top_dot_products(
            pivots, vector_entries, shortlist_size, limits=limits
        ).select("query", "entry")
        candidates = candidates.union(pivots.select("query", fallback)).toDF(
            "bucket", "number"
        )
        shortlists = materialize(candidates.join(vectors, "number"))
        hits = tiles.search_buckets(
            probes, shortlists, partial(DenseBlock, decimals=None), limits.block_rows
        )
        top_hits = materialize(tiles.top_k_hits(hits, k, None))
        if (
            shortlist_size >= n_vectors
            or tiles.measure_recall(top_hits, exact_sample) >= recall
        ):
            return top_hits
        shortlist_size *= _SHORTLIST_GROWTH


def _group_by_vector(entries: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct vector, with an array of its first ``k`` entries."""
    limited = tiles.limit_duplicate_vectors(
        entries.select("entry", "vector").distinct(), k
    )
    # Duplicates are already co-located, but grouping by floating-point values would trigger another shuffle.
    window = Window.partitionBy("hash", "vector").orderBy("entry")
    entry_ids = F.collect_list("entry").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = limited.select(
        "vector", entry_ids.alias("entry"), F.row_number().over(window).alias("place")
    )
    return materialize(ranked.filter(F.col("place") == 1).drop("place"))


def _prepare_queries(queries: DataFrame, k: int) -> DataFrame:
    return queries.select(
        "query", "vector", F.lit(k).alias("wanted"), F.lit(-math.inf).alias("bar")
    )


def _merge_top_hits(
    top_hits: DataFrame, hits: DataFrame, k: int, decimals: int | None
) -> DataFrame:
    """Merge new ``hits`` into the materialized ``top_hits``, re-ranking only the queries that have new hits."""
    hits = materialize(hits)
    affected = materialize(hits.select("query").distinct())
    merged = tiles.top_k_hits(
        prefilter.inner_join(top_hits, affected, ["query"]).unionByName(hits),
        k,
        decimals,
    )
    return prefilter.anti_join(top_hits, affected, ["query"]).unionByName(merged)


def _collect_longest_entries(
    entries: DataFrame, n_entries: int, share: float
) -> pa.Table:
    """Collect at most ``share`` of the entries by descending norm. A quantile sketch prunes rows before the sort."""
    (min_norm,) = entries.approxQuantile("length", [1 - share], share / 4)
    candidates = entries.filter(F.col("length") >= min_norm)
    return (
        candidates.orderBy(F.desc("length"), "entry")
        .limit(max(1, int(n_entries * share)))
        .toArrow()
    )


def _with_min_length(
    queries: DataFrame, hits: DataFrame, k: int, decimals: int | None
) -> DataFrame:
    min_norm = F.when(F.col("bar") > 0, F.try_divide("bar", l2_norm(F.col("vector"))))
    return tiles.with_raised_thresholds(queries, hits, k, decimals).withColumn(
        "needed", F.coalesce(min_norm, F.lit(0.0))
    )


def _length_band(length: str, max_length: float) -> Column:
    return F.least(
        F.floor(F.log(_BAND_RATIO, F.try_divide(F.lit(max_length), length))),
        F.lit(_LAST_BAND),
    )


def _nearest(queries: DataFrame, pivots: np.ndarray) -> Column:
    """Return the indices of the pivots nearest to each row's vector by cosine similarity."""
    norms = np.linalg.norm(pivots, axis=1, keepdims=True)
    directions = queries.sparkSession.sparkContext.broadcast(
        pivots / np.where(norms > 0, norms, 1)
    )
    n_probes = min(_DIRECTIONS_PER_QUERY, len(pivots))

    @F.arrow_udf("array<bigint>")
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(as_matrix(vectors), 1 + len(vectors) // 128)
        ids = [
            np.argpartition(batch @ directions.value.T, -n_probes, axis=1)[
                :, -n_probes:
            ].ravel()
            for batch in batches
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_probes, np.concatenate(ids)
        )

    return find_nearest_pivots("vector")
