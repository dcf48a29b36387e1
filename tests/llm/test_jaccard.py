"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playlens.llm import jaccard
from playlens.llm.count_tree import CountTree, find_candidate_points
from playlens.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from playlens.llm.shingles import ShingleSets, SimilarityThreshold
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    reference_connected_components,
    split_words,
)
from tests.support import assert_same_rows, records


def shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_jaccard_components(rows, size, threshold):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    linkable = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_id is not None and doc_shingles
    ]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(linkable, 2)
    links = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (overlap := len(x & y)) >= min_similarity * (len(x) + len(y) - overlap)
    ]
    component_ids = reference_connected_components(
        {doc_id for doc_id, _ in rows} - {None}, links
    )
    return [
        dict(
            doc_id=doc_id,
            n_shingles=len(doc_shingles),
            component_id=component_ids.get(doc_id),
        )
        for doc_id, doc_shingles in shingle_sets
    ]


def count_links(rows, size, threshold):
    shingle_sets = [
        shingles(None if doc_id is None else text, size) for doc_id, text in rows
    ]
    min_similarity = Fraction(str(threshold))
    counts = [0] * len(rows)
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(x & y)) and overlap >= min_similarity * (
            len(x) + len(y) - overlap
        ):
            counts[i] += 1
            counts[j] += 1
    return counts


@pytest.fixture(scope="module")
def rows():
    """Build pairs straddling every threshold and level boundary, a chain, a near-duplicate cluster, and edge cases."""
    rng = random.Random(1)
    texts = []
    for length in (
        1,
        2,
        3,
        4,
        5,
        7,
        11,
        12,
        14,
        17,
        18,
        19,
        20,
        33,
        36,
        64,
        70,
        130,
        260,
        3000,
    ):
        base = generate_words(rng, length)
        texts += [
            base,
            [word.upper() for word in base],
            base * 2,
            replace_random_words(rng, base, 1 + length // 60),
        ]
        texts += [
            base + generate_words(rng, max(1, round(length * ratio)))
            for ratio in (0.09, 0.11, 0.2, 0.26, 0.9)
        ]
    chain = generate_words(rng, 500)
    cluster_base = generate_words(rng, 90)
    footer = generate_words(rng, 40)
    texts += [chain[start : start + 100] for start in range(0, 200, 4)]
    texts += [
        replace_random_words(rng, cluster_base, rng.randrange(4)) for _ in range(150)
    ]
    texts += [generate_words(rng, rng.randrange(30)) + footer for _ in range(60)]
    texts += [
        generate_words(rng, rng.randrange(1, 25), vocabulary=2) for _ in range(80)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    base_rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    duplicate_id_rows = [(2**62, texts[100]), (2**62, texts[120]), (2**62, None)]
    return [*base_rows, *base_rows[130:140], *duplicate_id_rows, (None, texts[100])]


@pytest.mark.parametrize(
    ("size", "threshold", "tile"), [(3, 0.9, 12), (5, 0.8, 1024), (1, 0.5, 40)]
)
def test_components_match_all_pairs_reference(spark, rows, size, threshold, tile):
    result_df = jaccard_components(
        documents(spark, rows), size, threshold, tile_documents=tile
    )
    assert_same_rows(result_df, reference_jaccard_components(rows, size, threshold))


@pytest.mark.parametrize(("size", "threshold", "tile"), [(5, 0.8, 30), (1, 0.5, 1024)])
def test_counts_each_link_once_across_cells(spark, rows, size, threshold, tile):
    result_df = jaccard_join(
        documents(spark, rows), size, threshold, tile_documents=tile
    )
    expected = zip(
        reference_jaccard_components(rows, size, threshold),
        count_links(rows, size, threshold),
    )
    assert_same_rows(
        result_df, [row | {"n_links": n_links} for row, n_links in expected]
    )


def test_dedup_keeps_first_document_per_component_and_preserves_columns(spark):
    words = generate_words(random.Random(2), 14)
    # The first two texts share 8 of 10 shingles, which is exactly the threshold.
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[5:]),
        "",
        "",
        " ".join(words),
    ]
    docs = corpus.with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, texts[0])]), "component_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = records(deduped_df)
    assert sorted(str(row["doc_id"]) for row in actual) == ["0", "2", "3", "4", "None"]
    corpus.assert_clashing_columns_preserved(actual)


@pytest.fixture
def seats(monkeypatch):
    """Record the number of document-to-tile assignments in each search."""
    counts = []
    original_search = jaccard._CellSearch._search

    def search_spy(self, assignments_df):
        counts.append(assignments_df.selectExpr("explode(seats)").count())
        return original_search(self, assignments_df)

    monkeypatch.setattr(jaccard._CellSearch, "_search", search_spy)
    return counts


def test_links_star_shaped_cluster_at_linear_cost(spark, seats):
    rng = random.Random(4)
    original = generate_words(rng, 140)
    texts = [
        " ".join(replace_random_words(rng, original, 0 if i == 300 else 2))
        for i in range(600)
    ]
    actual = records(
        jaccard_components(
            documents(spark, enumerate(texts)), 3, 0.9, tile_documents=20
        )
    )
    assert {row["component_id"] for row in actual} == {0}
    assert sum(seats) < 6 * len(texts)


def test_limits_replication_of_templated_pages_just_below_threshold(spark, seats):
    rng = random.Random(5)
    template = generate_words(rng, 300)
    pages = [
        (doc_id, " ".join(replace_random_words(rng, template, 4)))
        for doc_id in range(400)
    ]
    assert_same_rows(
        jaccard_components(documents(spark, pages), 3, 0.9),
        reference_jaccard_components(pages, 3, 0.9),
    )
    assert sum(seats) < 2 * len(pages)


@pytest.mark.parametrize(
    ("insiders", "outsiders"), [(2, 1), (2, 40), (40, 3), (30, 25)]
)
def test_outsider_shares_exactly_one_tile_with_each_other_cell_member(
    spark, insiders, outsiders
):
    members = [
        (doc_id, 0, 0, doc_id if doc_id >= insiders else 0)
        for doc_id in range(insiders + outsiders)
    ]
    labelled_df = spark.createDataFrame(
        members, "doc_id bigint, level tinyint, cell bigint, label bigint"
    ).coalesce(1)
    assignments_df = jaccard._CellSearch(
        None, SimilarityThreshold(3, Fraction(9, 10)), 6
    )._outsiders_against_all(labelled_df)
    assignments = records(assignments_df.selectExpr("doc_id", "inline(seats)"))
    compared_pairs = [
        tuple(sorted((left["doc_id"], right["doc_id"])))
        for left, right in combinations(assignments, 2)
        if left["tile"] == right["tile"]
        and (left["asks"] and right["indexed"] or right["asks"] and left["indexed"])
    ]
    assert sorted(compared_pairs) == [
        pair for pair in combinations(range(len(members)), 2) if pair[1] >= insiders
    ]


def test_candidates_are_exactly_the_points_with_a_match_within_bound():
    rng = np.random.default_rng(6)
    points = (
        rng.integers(0, 14, (60, 24))[rng.integers(0, 60, 200)]
        + (rng.random((200, 24)) < 0.5) * 2
    )
    labels = rng.integers(0, 20, 200)
    is_query = rng.random(200) < 0.6
    is_indexed = rng.random(200) < 0.6
    overlap, union = (
        ufunc(points[:, None], points).sum(axis=2) for ufunc in (np.minimum, np.maximum)
    )
    pair_mask = (
        (10 * overlap >= 9 * union)
        & (labels[:, None] != labels)
        & is_query[:, None]
        & is_indexed
    )
    candidates = find_candidate_points(
        points, SimilarityThreshold(3, Fraction(9, 10)), labels, is_query, is_indexed
    )
    assert (
        candidates.tolist()
        == np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1)).tolist()
    )
    assert 0 < len(candidates) < 100


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_count_tree_returns_only_points_within_bound_without_false_negatives():
    rng = random.Random(3)
    bases = [generate_words(rng, 100) for _ in range(30)]
    texts = [
        " ".join(replace_random_words(rng, rng.choice(bases), rng.randrange(3)))
        for _ in range(300)
    ]
    similarity = SimilarityThreshold(3, Fraction(9, 10))
    shingle_sets = [shingles(text, 3) for text in texts]
    points, _ = ShingleSets(pa.array(texts), 3).grouped(
        np.arange(300), similarity.groups(3)
    )
    tree = CountTree(points)
    for point, query in zip(points, shingle_sets):
        matches = set(tree.search(point, similarity, np.ones(300, bool)).tolist())
        within_bound = 10 * np.minimum(points, point).sum(axis=1) >= 9 * np.maximum(
            points, point
        ).sum(axis=1)
        assert matches == set(np.flatnonzero(within_bound).tolist())
        assert matches >= {
            i
            for i, other in enumerate(shingle_sets)
            if 10 * len(query & other) >= 9 * len(query | other)
        }
        assert len(matches) < 30


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)
