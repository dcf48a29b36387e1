"""Exact near-duplicate search over embeddings, using tiled comparisons in principal component order.

1. Identical vectors are deduplicated and weighted by their number of occurrences.
2. The second-moment matrix of the unit vectors gives a basis whose leading dimensions capture the most energy.
3. Vectors are sorted by their leading coordinates and split into equal-sized tiles, regardless of density. Two
   tiles are compared only if their bounding boxes are close enough for a match, as found by a bounding-box tree.
4. Tiles are compared on their leading dimensions first (``cosine_tiles``). Each comparison emits a count and at most
   one edge per vector, never the full list of pairs.

Both pruning steps work better the more energy the leading components capture. For isotropic vectors every pair of
tiles is compared, so runtime is quadratic in the number of vectors while memory stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.cosine_tiles import (
    TOLERANCE,
    Tile,
    as_matrix,
    as_unit_matrix,
    find_similar_pairs,
)
from playlens.operators.components import connected_components, merge_roots
from playlens.operators.joins import lookup_join, union_all
from playlens.operators.numbering import number_rows
from playlens.operators.sizing import shuffle_partition_count
from playlens.sources.scratch import materialize, short_lived

TILE_VECTORS = 4096
TILE_ELEMENTS = 2**21

# Rotate at most this many coordinates to bound the size of the basis. Any remaining coordinates follow unchanged.
MAX_ROTATED_DIMENSIONS = 1024

BOX_DIMENSIONS = 4
BOXES_PER_NODE = 32

_MATCH_SCHEMA = "vector bigint, partners bigint, vec_id bigint, root bigint"


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, tile_vectors: int = TILE_VECTORS
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows match when the cosine similarity of their embeddings, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest id in its connected component, and
    ``kept`` marks the row with that id.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or of different lengths.
    Duplicate rows match each other. Rows with the same id belong to the same component.
    A row with a null id has no matches or component and is kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vec_id = F.col("vec_id")
    embedding = F.col("embedding")
    valid_embedding = F.when(
        vec_id.isNotNull() & _is_finite_nonzero(embedding), embedding
    )
    rows = vectors.select(vec_id.cast("bigint"), valid_embedding.alias("embedding"))
    rows = rows.withColumns(
        {
            "key": F.xxhash64(embedding),
            "check": F.xxhash64(F.size(embedding), embedding),
        }
    )
    digest_cols = ["key", "check"]
    with short_lived() as keep_result:
        deduped = (
            rows.dropna()
            .groupBy(*digest_cols, embedding)
            .agg(F.min(vec_id).alias("first"), F.count("*").alias("n"))
        )
        deduped = materialize(
            deduped.withColumn("vector", F.monotonically_increasing_id())
        )
        matches = materialize(_find_all_matches(deduped, threshold, tile_vectors))
        neighbor_counts = matches.groupBy("vector").agg(
            F.sum("partners").alias("partners")
        )
        n_links = F.coalesce("partners", F.lit(0)) + F.col("n") - 1
        link_counts = deduped.join(neighbor_counts, "vector", "left").select(
            *digest_cols, "first", n_links.alias("n_links")
        )
        with_counts = materialize(
            lookup_join(
                rows.drop("embedding"),
                link_counts.filter(F.col("n_links") > 0),
                digest_cols,
                "left",
            )
        )
        roots = connected_components(
            matches.select(vec_id, "root").union(
                with_counts.select(vec_id, "first").dropna()
            )
        )
        return keep_result(
            with_counts.join(roots, vec_id == F.col("node"), "left").select(
                vec_id,
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("root", vec_id).alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(embedding, lambda x: x != 0)


def _find_all_matches(
    deduped: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Find matches separately for each vector length. ``n`` elements in total yield at most ``sqrt(n)`` searches."""
    length = F.size("embedding")
    match_dfs = [deduped.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for dimensions, _ in (
        deduped.groupBy(length).count().filter(F.col("count") > 1).collect()
    ):
        tile_size = max(min(tile_vectors, TILE_ELEMENTS // dimensions), 1)
        match_dfs.append(
            _find_matches_for_dimension(
                deduped.filter(length == dimensions), dimensions, threshold, tile_size
            )
        )
    return union_all(match_dfs)


def _find_matches_for_dimension(
    deduped: DataFrame, dimensions: int, threshold: float, tile_size: int
) -> DataFrame:
    """Return each matched vector's neighbor count and smallest connected id within each tile pair."""
    basis = deduped.sparkSession.sparkContext.broadcast(
        _principal_axes(deduped, min(dimensions, MAX_ROTATED_DIMENSIONS))
    )
    radius = math.sqrt(2 - 2 * threshold + TOLERANCE)
    projected = materialize(
        deduped.select("vector", "first", "n", "embedding", _leading_coordinates(basis))
    )
    grid_order = [
        F.transform("leading", lambda coordinate: F.floor(coordinate / radius)),
        "vector",
    ]
    tile_id = F.floor((F.col("number") - 1) / tile_size)
    tiled = number_rows(projected, grid_order, "number").withColumn("tile", tile_id)

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("tile")
        vectors = as_matrix(tile_pair["embedding"])
        weights = tile_pair["n"].to_numpy()
        split = pc.sum(pc.equal(tile_pair["tile"], tile_pair["tile"][0])).as_py() % len(
            vectors
        )
        right = Tile(vectors[split:], basis.value)
        left = Tile(vectors[:split], basis.value) if split else right
        ids, nodes = np.unique(tile_pair["first"].to_numpy(), return_inverse=True)
        neighbor_counts = np.zeros(len(vectors), np.int64)
        roots = np.arange(len(ids))
        for left_idx, right_idx in find_similar_pairs(left, right, threshold):
            np.add.at(neighbor_counts, left_idx, weights[right_idx + split])
            np.add.at(neighbor_counts, right_idx + split, weights[left_idx])
            roots = merge_roots(roots, nodes[left_idx], nodes[right_idx + split])
        columns = {
            "vector": tile_pair["vector"],
            "partners": neighbor_counts,
            "vec_id": ids[nodes],
            "root": ids[roots[nodes]],
        }
        return pa.table(columns).filter(neighbor_counts > 0)

    replicated = tiled.drop("leading", "number").join(
        _assign_tile_pairs(tiled, radius), "tile"
    )
    return replicated.groupBy("one", "other").applyInArrow(compare_tiles, _MATCH_SCHEMA)


def _principal_axes(deduped: DataFrame, dimensions: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit_vectors = as_unit_matrix(batch["embedding"])[:, :dimensions]
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "moment": total[total != 0]}
        )

    partial_sums = deduped.select("embedding").mapInArrow(
        compute_moments, "place bigint, moment double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("moment").alias("moment")).toArrow()
    matrix = np.zeros((dimensions, dimensions))
    matrix.flat[sums["place"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _leading_coordinates(basis: Broadcast) -> Column:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        axes = basis.value[:, :BOX_DIMENSIONS]
        coordinates = as_unit_matrix(embeddings)[:, : len(axes)] @ axes
        return pa.FixedSizeListArray.from_arrays(
            coordinates.ravel(), axes.shape[1]
        ).cast(pa.list_(pa.float64()))

    return project("embedding").alias("leading")


def _assign_tile_pairs(tiled: DataFrame, radius: float) -> DataFrame:
    """Return ``(tile, one, other)`` for both tiles of each pair ``one <= other`` whose boxes are within ``radius``."""
    points = tiled.select(
        F.col("tile").alias("box"),
        F.col("leading").alias("low"),
        F.col("leading").alias("high"),
    )
    boxes = _compute_bounding_boxes(points, F.col("box"))
    nearby_pairs = _find_nearby_box_pairs(boxes, boxes.count(), radius)
    return nearby_pairs.select(
        F.explode(F.array_distinct(F.array("one", "other"))).alias("tile"),
        "one",
        "other",
    )


def _compute_bounding_boxes(boxes: DataFrame, group_key: Column) -> DataFrame:
    """Group boxes by ``group_key`` and materialize each group's bounding box as ``(box, low, high)``."""

    def aggregate_corner(name: str, agg_func) -> Column:
        return F.array_compact(
            F.array(*[agg_func(F.get(name, axis)) for axis in range(BOX_DIMENSIONS)])
        ).alias(name)

    return materialize(
        boxes.groupBy(group_key.alias("box")).agg(
            aggregate_corner("low", F.min), aggregate_corner("high", F.max)
        )
    )


def _find_nearby_box_pairs(boxes: DataFrame, n_boxes: int, radius: float) -> DataFrame:
    """Return the id pairs ``one <= other`` of boxes within ``radius`` of each other.

    Consecutive boxes share a parent node, and only children of nearby nodes are compared. Each box is its own join
    key, which avoids skew even if all vectors are concentrated in one region of the space.
    """
    node_pairs = boxes.sparkSession.range(1).select(
        F.col("id").alias("one"), F.col("id").alias("other")
    )
    if n_boxes > BOXES_PER_NODE:
        parents = _compute_bounding_boxes(boxes, F.floor(F.col("box") / BOXES_PER_NODE))
        node_pairs = _find_nearby_box_pairs(
            parents, math.ceil(n_boxes / BOXES_PER_NODE), radius
        )
        node_pairs = node_pairs.repartition(
            shuffle_partition_count(node_pairs), "one", "other"
        )
    for side in ("one", "other"):
        first_child = F.col(side) * BOXES_PER_NODE
        node_pairs = node_pairs.withColumn(
            side, F.explode(F.sequence(first_child, first_child + BOXES_PER_NODE - 1))
        )
    pairs = node_pairs.filter(F.col("one") <= F.col("other"))
    for side in ("one", "other"):
        pairs = pairs.join(boxes.toDF(side, f"{side}_low", f"{side}_high"), side)

    def squared_gap(lower: str, upper: str) -> Column:
        gaps = F.zip_with(
            f"{lower}_high",
            f"{upper}_low",
            lambda high, low: F.greatest(low - high, F.lit(0.0)),
        )
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    return pairs.filter(
        squared_gap("one", "other") + squared_gap("other", "one") <= radius**2
    ).select("one", "other")
