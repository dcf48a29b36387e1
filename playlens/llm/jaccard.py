"""Exact Jaccard self-join on word shingles, using R-trees over count vectors.

Shingles are hashed into groups, and a document's per-group counts form its count vector. An R-tree over these vectors
prunes most pairs, and the rest are verified (``count_tree``). A single tree over the whole corpus would neither fit
in a task nor prune well in so many dimensions, so the groups are also used to partition the documents:

1. Documents with identical shingle sets are deduplicated, keeping the first as the representative.
2. Similar sets differ in at most ``d`` shingles, so they agree on at least one of any ``d + 1`` groups. For each of
   its ``d + 1`` rarest group signatures, a document is assigned to the *cell* of the first document with that
   signature. Similar documents are guaranteed to share a cell, boilerplate is skipped, and most documents get no
   cell at all. Heavily overlapping cells, such as those of pages built from one template, are merged.
3. Each document is first searched within its primary cell. A cell is a single tile with one tree or, if oversized,
   many small, randomly overlapping tiles that all contain its most typical document. This connects a cluster of near
   duplicates in linear time, even if they are similar only to their original.
4. In each unresolved cell, documents outside the largest component are searched against the whole cell, tile by tile,
   so no connection is missed. These tiles receive only count vectors. A document's text is shuffled only to the
   tiles where it still has a candidate to verify after pruning.

The number of groups grows with set size, in discrete levels. A pair is found at the level of its larger set.

Connected components need only a subset of the edges. To count them all, ``jaccard_join`` then searches the cells of
the matched documents exhaustively. Its tiles return a count per document, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.count_tree import count_similar, link_similar, find_candidate_points
from playlens.llm.repeats import Records, bucket_count, find_duplicate_candidates
from playlens.llm.rows import (
    DOCUMENT_KEY,
    select_documents_with_id,
    pack_documents,
    unpack_rows,
)
from playlens.llm.shingles import (
    LEVEL_0_SIZE,
    ShingleSets,
    SimilarityThreshold,
    size_levels,
)
from playlens.llm.words import mix64, slice_batches
from playlens.operators import prefilter
from playlens.operators.components import connected_components
from playlens.operators.joins import lookup_join
from playlens.operators.sizing import shuffle_partition_count
from playlens.sources.scratch import materialize, short_lived

TILE_DOCUMENTS = 1024
TILE_SHINGLES = 2**20

# Documents per tile side where small tiles need little more replication than large ones. They balance task sizes.
SMALL_TILE_DOCUMENTS = 64

_CELL_COLUMNS = ["level", "cell"]
_DIGEST_COLUMNS = ["key", "check"]


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest id.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Two documents match when the Jaccard similarity of their sets is at least ``threshold``. The
    result is exact for any threshold, but below about 0.7 cell sizes grow with the corpus.

    A null or blank text has an empty set and never matches. Rows with the same id belong to the same component, which
    includes the matches of all their texts. A row with a null id has no matches or component.
    """
    similarity = _build_similarity(shingle_words, threshold)
    with short_lived() as keep_result:
        labelled = _assign_components(pack_documents(docs), similarity, tile_documents)
        return keep_result(labelled.select("doc_id", "n_shingles", "component_id"))


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return the output of ``jaccard_components`` plus ``n_links``, the number of other rows each row matches directly.

    Duplicate rows match each other, and a row with no words or a null id has no matches. Identical sets are counted
    without being compared. Runtime is quadratic in the number of distinct near duplicates within a component.
    """
    similarity = _build_similarity(shingle_words, threshold)
    packed = pack_documents(docs)
    has_id = F.col("doc_id").isNotNull()
    with short_lived() as keep_result:
        labelled = materialize(_assign_components(packed, similarity, tile_documents))
        classes = labelled.filter(has_id & (F.col("n_shingles") > 0)).groupBy(
            *_DIGEST_COLUMNS, "component_id"
        )
        classes = classes.agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("weight")
        )
        classes = materialize(
            classes.withColumn("class_id", F.monotonically_increasing_id())
        )
        neighbor_counts = _count_neighbors(
            _get_linked_representatives(select_documents_with_id(packed), classes),
            similarity,
            tile_documents,
        )
        n_links = F.coalesce("partners", F.lit(0)) + F.col("weight") - 1
        link_counts = (
            classes.join(neighbor_counts, "class_id", "left")
            .filter(n_links > 0)
            .select(*_DIGEST_COLUMNS, n_links.alias("links"))
        )
        row_link_count = F.coalesce(F.when(has_id, F.col("links")), F.lit(0)).alias(
            "n_links"
        )
        with_counts = lookup_join(labelled, link_counts, _DIGEST_COLUMNS, "left")
        return keep_result(
            with_counts.select("doc_id", "n_shingles", "component_id", row_link_count)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in their component. See ``jaccard_components``."""
    duplicates = jaccard_components(docs, shingle_words, threshold).filter(
        F.col("component_id") < F.col("doc_id")
    )
    return unpack_rows(
        prefilter.anti_join(pack_documents(docs), duplicates, ["doc_id"])
    )


def _build_similarity(shingle_words: int, threshold: float) -> SimilarityThreshold:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    return SimilarityThreshold(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )


def _assign_components(
    packed: DataFrame, similarity: SimilarityThreshold, tile_documents: int
) -> DataFrame:
    """Return ``(doc_id, n_shingles, key, check, variant, component_id)`` per row; key and check form the set digest."""
    schema = "doc_id bigint, n_shingles bigint, key bigint, check bigint, variant int"
    digests = materialize(
        packed.drop("row").mapInArrow(
            partial(_compute_set_digests, similarity.shingle_words), schema
        )
    )
    duplicates = materialize(_find_duplicate_sets(digests))
    deduped = prefilter.anti_join(
        select_documents_with_id(packed), duplicates, DOCUMENT_KEY
    )
    members = materialize(
        _merge_cells(
            materialize(_assign_cells(deduped, similarity, bucket_count(packed)))
        )
    )
    edges = _CellSearch(
        select_documents_with_id(packed), similarity, tile_documents
    ).links(members)
    roots = connected_components(edges.union(duplicates.select("doc_id", "original")))
    labelled = digests.join(roots, F.col("doc_id") == F.col("node"), "left")
    return labelled.select(
        *digests.columns, F.coalesce("root", "doc_id").alias("component_id")
    )


def _compute_set_digests(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = ShingleSets(batch["text"], shingle_words)
        key, checksum = (digest.view(np.int64) for digest in sets.digests())
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "key": key,
            "check": checksum,
        }
        yield pa.record_batch(columns | {"variant": batch["variant"]})


def _find_duplicate_sets(digests: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, original)`` for documents whose shingle set also occurs under a smaller id."""
    non_empty = digests.filter(F.col("n_shingles") > 0)
    id_ranges = non_empty.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicated = lookup_join(
        non_empty, id_ranges.filter(F.col("original") < F.col("last")), _DIGEST_COLUMNS
    )
    return duplicated.filter(F.col("original") < F.col("doc_id")).select(
        "doc_id", "variant", "original"
    )


def _assign_cells(
    texts: DataFrame, similarity: SimilarityThreshold, n_buckets: int
) -> DataFrame:
    """Return ``(doc_id, level, cell, typicality, home)``. ``home`` is a document's primary (lowest) cell per level."""
    fields = {"level": "tinyint", "spare": "int"}
    candidates = materialize(
        find_duplicate_candidates(
            texts, partial(_build_group_records, similarity), fields, n_buckets
        )
    )
    cell = F.when(F.min("doc_id") < F.max("doc_id"), F.min("doc_id"))
    signatures = (
        candidates.groupBy("key")
        .agg(cell.alias("cell"), F.count("*").alias("holders"))
        .dropna()
    )
    doc_window = Window.partitionBy("doc_id", "level")
    frequency_rank = F.row_number().over(
        doc_window.orderBy(F.desc("holders"), F.desc("cell"))
    )
    typicality = F.sum("holders").over(doc_window)
    ranked = lookup_join(candidates, signatures, "key").withColumns(
        {"place": frequency_rank, "typicality": typicality}
    )
    return _with_primary_cell(ranked.filter(F.col("place") > F.col("spare")))


def _with_primary_cell(members: DataFrame) -> DataFrame:
    """Deduplicate memberships and add the primary cell as ``home``. A document has at most one cell per group."""
    cells = members.groupBy("doc_id", "level", "typicality").agg(
        F.collect_set("cell").alias("cells")
    )
    return (
        cells.withColumn("home", F.array_min("cells"))
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )


def _merge_cells(members: DataFrame) -> DataFrame:
    """Merge each cell into its members' most common primary cell, if that adds fewer pairs than it removes.

    All members of a cell move together, so documents that shared a cell still share one.
    """
    cells = members.groupBy(*_CELL_COLUMNS, "home").count().groupBy(*_CELL_COLUMNS)
    cells = cells.agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "home")).alias("most")
    )
    targets = cells.select(
        "level", F.col("cell").alias("host"), F.col("size").alias("host_size")
    )
    sources = cells.withColumn("host", F.col("most.home")).filter(
        F.col("host") != F.col("cell")
    )
    size = F.col("size").cast("double")
    reduces_pairs = (size - F.col("most.count")) * F.col("host_size") < size * (
        size - 1
    ) / 2
    merges = (
        lookup_join(sources, targets, ["level", "host"])
        .filter(reduces_pairs)
        .select(*_CELL_COLUMNS, "host")
    )
    return _with_primary_cell(
        lookup_join(members, merges, _CELL_COLUMNS, "left").withColumn(
            "cell", F.coalesce("host", "cell")
        )
    )


def _build_group_records(
    similarity: SimilarityThreshold, batch: pa.RecordBatch
) -> Records:
    """Build a record per document, level and group. ``spare`` is the number of groups the document can still skip.

    Empty groups are treated as the most frequent and are skipped here, starting from the last.
    """
    sets = ShingleSets(batch["text"], similarity.shingle_words)
    max_match_sizes = similarity.largest_partner(sets.sizes)
    parts = []
    for level, indices in _group_by_level(sets, similarity):
        n_groups = similarity.groups(level)
        counts, signatures = sets.grouped(indices, n_groups)
        skip_budget = (
            n_groups
            - 1
            - np.minimum(
                (max_match_sizes - sets.sizes)[indices], similarity.differences(level)
            )
        )
        empty_suffix_counts = np.cumsum(counts[:, ::-1] == 0, axis=1)[:, ::-1]
        row, group = np.nonzero(
            (counts > 0) | (empty_suffix_counts > skip_budget[:, None])
        )
        seeds = mix64(np.arange(n_groups, dtype=np.uint64) + np.uint64(level << 32))
        parts.append(
            {
                "key": mix64(signatures[row, group] + seeds[group]),
                "doc_id": batch["doc_id"].to_numpy()[indices][row],
                "level": np.full(len(row), level),
                "spare": np.maximum(skip_budget - empty_suffix_counts[:, 0], 0)[row],
            }
        )
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _group_by_level(
    sets: ShingleSets, similarity: SimilarityThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the indices of the sets that belong to it or could match a larger set that does."""
    min_levels = size_levels(sets.sizes)
    max_levels = size_levels(similarity.largest_partner(sets.sizes))
    for level in range(min_levels.min(), max_levels.max() + 1):
        yield level, np.flatnonzero(
            (min_levels <= level) & (level <= max_levels) & (sets.sizes > 0)
        )


def _build_count_vectors(
    similarity: SimilarityThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, level, point)``, encoding counts as little-endian integers of one byte each if they fit."""
    for batch in slice_batches(batches):
        sets = ShingleSets(batch["text"], similarity.shingle_words)
        for level, indices in _group_by_level(sets, similarity):
            counts, _ = sets.grouped(indices, similarity.groups(level))
            downcast_counts = counts.astype(
                np.min_scalar_type(counts.max(initial=0)).newbyteorder("<")
            )
            points = pa.array(
                [point.tobytes() for point in downcast_counts], pa.binary()
            )
            columns = [
                batch["doc_id"].take(indices),
                np.full(len(indices), level, np.int8),
                points,
            ]
            yield pa.record_batch(columns, ["doc_id", "level", "point"])


class _CellSearch:
    """Searches cells by splitting them into tiles. In a tile, a document is a query (``asks``), indexed, or both."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityThreshold, tile_documents: int
    ):
        self.texts = texts
        self.similarity = similarity
        self.capacity = _tile_capacity(tile_documents)
        self.small_capacity = F.least(self.capacity, F.lit(SMALL_TILE_DOCUMENTS))

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges that produce the same connected components as all similar pairs within cells."""
        members = members.withColumn("is_home", F.col("cell") == F.col("home")).drop(
            "home"
        )
        cells = members.groupBy(*_CELL_COLUMNS).agg(
            F.count("*").alias("size"),
            F.count_if("is_home").alias("at_home"),
            F.max_by("doc_id", F.when(F.col("is_home"), F.col("typicality"))).alias(
                "centre"
            ),
        )
        members = materialize(
            lookup_join(members, cells.filter(F.col("size") > 1), _CELL_COLUMNS)
        )
        components = connected_components(self._search(self._home_tiles(members)))
        unresolved = members.filter(F.col("size") > F.least("at_home", self.capacity))
        labelled = unresolved.join(components, F.col("doc_id") == F.col("node"), "left")
        labelled = materialize(
            labelled.select(
                "doc_id", *_CELL_COLUMNS, F.coalesce("root", "doc_id").alias("label")
            )
        )
        return components.union(
            self._search(
                self._promising(materialize(self._outsiders_against_all(labelled)))
            )
        )

    def _home_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each document to the single tile of its primary cell.

        In an oversized cell, each document gets up to two random tiles, and the centre is replicated to all of them.
        """
        n_primary = F.col("at_home")
        n_tiles = F.when(n_primary <= self.capacity, 1).otherwise(
            F.ceil(2 * n_primary / self.small_capacity)
        )
        random_tiles = F.array_distinct(
            F.array(
                *[
                    F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_tiles)
                    for salt in range(2)
                ]
            )
        )
        tile_ids = F.when(
            F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), n_tiles - 1)
        ).otherwise(random_tiles)
        assignments = F.transform(
            tile_ids, lambda tile_id: _tile_assignment(tile_id, True, True)
        )
        non_singletons = members.filter(F.col("is_home") & (n_primary > 1))
        return non_singletons.select(
            "doc_id",
            *_CELL_COLUMNS,
            assignments.alias("seats"),
            F.col("doc_id").alias("label"),
        )

    def _outsiders_against_all(self, labelled: DataFrame) -> DataFrame:
        """Assign tiles so each member outside its cell's largest component is compared with every other member once.

        Each block of these members gets a row of tiles: one for itself and the first block of the largest component,
        one for each later block outside that component, and one for each remaining block inside it.
        """
        n_inside = F.max("count")
        n_outside = F.sum("count") - F.max("count")
        docs_per_column = F.least(
            F.greatest(n_outside, self.small_capacity), self.capacity
        )
        component_sizes = labelled.groupBy(*_CELL_COLUMNS, "label").count()
        grids = component_sizes.groupBy(*_CELL_COLUMNS).agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.ceil(n_outside / self.capacity).alias("rows"),
            F.ceil(n_inside / docs_per_column).alias("columns"),
        )
        n_rows = F.col("rows")
        n_columns = F.col("columns")
        column = F.pmod(F.xxhash64("doc_id"), n_columns)
        width = n_rows + n_columns - 1
        inside_assignments = F.transform(
            F.sequence(F.lit(0), n_rows - 1),
            lambda row: _tile_assignment(
                row * width + F.when(column == 0, row).otherwise(n_rows + column - 1),
                False,
                True,
            ),
        )
        outside_assignments = _block_tile_assignments(
            F.pmod(F.xxhash64("doc_id"), n_rows), width
        )
        assignments = F.when(
            F.col("label") == F.col("largest"), inside_assignments
        ).otherwise(outside_assignments)
        with_grid = lookup_join(labelled, grids.filter(n_rows > 0), _CELL_COLUMNS)
        return with_grid.select(
            "doc_id", *_CELL_COLUMNS, assignments.alias("seats"), "label"
        )

    def _promising(self, assigned: DataFrame) -> DataFrame:
        """Keep the assignments with a candidate match from another component in the same tile.

        Uses only count vectors, so no text is shuffled.
        """
        similarity = self.similarity
        candidate_texts = prefilter.bloom_filter_rows(
            self.texts.select("doc_id", "text"), assigned, ["doc_id"]
        )
        points = candidate_texts.mapInArrow(
            partial(_build_count_vectors, similarity),
            "doc_id bigint, level tinyint, point binary",
        )
        assignments = assigned.join(points, ["doc_id", "level"]).select(
            "doc_id", *_CELL_COLUMNS, F.inline("seats"), "label", "point"
        )

        def filter_candidates(tile: pa.Table) -> pa.Table:
            n_groups = similarity.groups(tile["level"][0].as_py())
            counts = [
                np.frombuffer(point, f"<u{len(point) // n_groups}")
                for point in tile["point"].to_pylist()
            ]
            columns = (tile[name].to_numpy() for name in ("label", "asks", "indexed"))
            candidate_idx = find_candidate_points(
                np.array(counts, np.int32), similarity, *columns
            )
            _, first_idx = np.unique(
                tile["doc_id"].to_numpy()[candidate_idx], return_index=True
            )
            return tile.drop_columns("point").take(candidate_idx[first_idx])

        # Repartition explicitly: Spark would size these tasks by bytes, but they are small and compute-heavy.
        tiles = assignments.repartition(
            shuffle_partition_count(assignments), *_CELL_COLUMNS, "tile"
        ).groupBy(*_CELL_COLUMNS, "tile")
        candidates = tiles.applyInArrow(
            filter_candidates, assignments.drop("point").schema.toNullable()
        )
        return candidates.select(
            "doc_id",
            *_CELL_COLUMNS,
            F.array(F.struct("tile", "asks", "indexed")).alias("seats"),
            "label",
        )

    def _search(self, assigned: DataFrame) -> DataFrame:
        with_texts = prefilter.inner_join(self.texts, materialize(assigned), ["doc_id"])
        tiles = with_texts.select(
            *_CELL_COLUMNS, F.inline("seats"), "label", "text"
        ).groupBy(*_CELL_COLUMNS, "tile")
        similarity = self.similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            sets = ShingleSets(tile["text"], similarity.shingle_words)
            columns = (tile[name].to_numpy() for name in ("label", "asks", "indexed"))
            return pa.table(
                list(
                    link_similar(sets, tile["level"][0].as_py(), similarity, *columns)
                ),
                ["node", "root"],
            )

        return materialize(tiles.applyInArrow(find_edges, "node bigint, root bigint"))


def _get_linked_representatives(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``(doc_id, weight, text)`` for each class of identical sets that shares its component with another class.

    ``doc_id`` holds the class id.
    """
    multi_class_components = (
        classes.groupBy("component_id").count().filter(F.col("count") > 1).drop("count")
    )
    linked_classes = lookup_join(
        classes, multi_class_components, "component_id", "left_semi"
    ).select("first.*", "class_id", "weight")
    representatives = prefilter.inner_join(
        texts, materialize(linked_classes), DOCUMENT_KEY
    ).dropDuplicates(["class_id"])
    return materialize(
        representatives.select(F.col("class_id").alias("doc_id"), "weight", "text")
    )


def _count_neighbors(
    texts: DataFrame, similarity: SimilarityThreshold, tile_documents: int
) -> DataFrame:
    """Return neighbor counts as ``(class_id, partners)``.

    Each cell is split into blocks, and each block is compared with itself and every later block.
    """
    members = materialize(
        _assign_cells(texts, similarity, bucket_count(texts)).select(
            "doc_id", *_CELL_COLUMNS
        )
    )
    cell_sizes = members.groupBy(*_CELL_COLUMNS).count().filter(F.col("count") > 1)
    n_blocks = F.ceil(F.col("count") / _tile_capacity(tile_documents))
    assignments = _block_tile_assignments(
        F.pmod(F.xxhash64("doc_id"), n_blocks), n_blocks
    )
    preceding_window = (
        Window.partitionBy("doc_id", "level")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned = lookup_join(members, cell_sizes, _CELL_COLUMNS).select(
        "doc_id",
        *_CELL_COLUMNS,
        assignments.alias("seats"),
        F.collect_list("cell").over(preceding_window).alias("earlier"),
    )
    tiles = assigned.join(texts, "doc_id").select(
        *_CELL_COLUMNS, F.inline("seats"), "earlier", *texts.columns
    )

    def count_tile_neighbors(tile: pa.Table) -> pa.Table:
        sets = ShingleSets(tile["text"], similarity.shingle_words)
        columns = (tile[name].to_numpy() for name in ("weight", "asks", "indexed"))
        neighbor_counts = count_similar(
            sets,
            tile["level"][0].as_py(),
            similarity,
            *columns,
            tile["earlier"].combine_chunks(),
        )
        return pa.table(
            {"class_id": tile["doc_id"], "partners": neighbor_counts}
        ).filter(neighbor_counts > 0)

    counts = tiles.groupBy(*_CELL_COLUMNS, "tile").applyInArrow(
        count_tile_neighbors, "class_id bigint, partners bigint"
    )
    return materialize(
        counts.groupBy("class_id").agg(F.sum("partners").alias("partners"))
    )


def _tile_capacity(tile_documents: int) -> Column:
    """Return the number of documents per tile side at each row's ``level``."""
    level_capacity = F.ceil(TILE_SHINGLES / (LEVEL_0_SIZE * F.pow(F.lit(2), "level")))
    return F.least(F.greatest(level_capacity, F.lit(2)), F.lit(tile_documents))


def _block_tile_assignments(block: Column, n_blocks: Column) -> Column:
    """Return a tile assignment pairing ``block`` with each block. The earlier block queries; the later is indexed."""
    return F.transform(
        F.sequence(F.lit(0), n_blocks - 1),
        lambda other: _tile_assignment(
            F.least(block, other) * n_blocks + F.greatest(block, other),
            block <= other,
            block >= other,
        ),
    )


def _tile_assignment(
    tile_id: Column, is_query: Column | bool, is_indexed: Column | bool
) -> Column:
    return F.struct(
        tile_id.cast("bigint").alias("tile"),
        F.lit(is_query).alias("asks"),
        F.lit(is_indexed).alias("indexed"),
    )
