"""Tests for recompression, and for substring deduplication against a reference that indexes every window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm.recompression import recompress, compute_window_anchors
from playlens.llm.rows import select_documents_with_id, pack_documents
from playlens.llm.substrings import find_later_duplicate_spans, remove_repeated_passages
from playlens.llm.words import mix64
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    positions_to_spans,
    documents,
    replace_random_words,
    only,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, records


def reference_substring_dedup(rows, window):
    def get_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in rows:
        if doc_id is not None:
            first_doc_ids.update(
                {
                    passage: min(doc_id, first_doc_ids.get(passage, doc_id))
                    for passage in get_windows(text)
                }
            )
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, passage in enumerate(get_windows(text))
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        remaining_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        stats = dict(
            n_words=len(remaining_words) + len(removed),
            n_removed=len(removed),
            removed=positions_to_spans(removed),
        )
        yield dict(
            doc_id=doc_id, text=None if text is None else remaining_words, **stats
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    long_doc = generate_words(rng, 30_000)
    boilerplate = generate_words(rng, 60)
    word_lists = [
        long_doc,
        long_doc[5000:9000],
        replace_random_words(rng, long_doc[:2000], 90),
        boilerplate * 3,
    ]
    word_lists += [
        generate_words(rng, 20) + long_doc[100 * n :][:n] + generate_words(rng, n % 3)
        for n in range(1, 60)
    ]
    word_lists += [
        generate_words(rng, rng.randrange(9))
        + boilerplate
        + generate_words(rng, rng.randrange(9))
        for _ in range(70)
    ]
    word_lists += [generate_words(rng, 80, vocabulary=2) for _ in range(40)]
    word_lists += [
        generate_words(rng, 3) + ["la"] * n + ["di", "da"] * n
        for n in (6, 12, 13, 14, 60)
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)[:-1]
        for words in word_lists
    ]
    base_rows = list(
        zip(
            rng.sample(range(-500, 500), len(word_lists) + 2 * len(EDGE_CASE_TEXTS)),
            texts + 2 * EDGE_CASE_TEXTS,
        )
    )
    return [
        *base_rows,
        *base_rows[60:70],
        (2**62, texts[50]),
        (2**62, texts[3]),
        (None, texts[3]),
    ]


@pytest.mark.parametrize("window", [1, 13, 50])
def test_substring_dedup_matches_reference(spark, rows, window):
    actual = records(
        remove_repeated_passages(documents(spark, rows).drop("source"), window)
    )
    tokenized_rows = [
        row | {"text": None if row["text"] is None else split_words(row["text"])}
        for row in actual
    ]
    assert_same_rows(tokenized_rows, reference_substring_dedup(rows, window))


def test_long_duplicate_is_matched_by_symbols_with_windows_only_at_boundaries(spark):
    rng = random.Random(2)
    shared_passage = generate_words(rng, 5000)
    rows = [
        (
            doc_id,
            " ".join(
                generate_words(rng, 100) + shared_passage + generate_words(rng, 100)
            ),
        )
        for doc_id in (1, 2)
    ]
    symbol_matches, window_matches = map(
        records,
        find_later_duplicate_spans(
            select_documents_with_id(pack_documents(documents(spark, rows))), 13
        ),
    )
    covered_positions = {
        pos
        for row in symbol_matches
        for pos in range(row["span"]["start"], row["span"]["stop"])
    }
    assert set(range(150, 5050)) <= covered_positions <= set(range(100, 5100))
    assert {row["doc_id"] for row in symbol_matches} == {2}
    assert len(symbol_matches) < 40 and len(window_matches) < 500


def test_preserves_remaining_text_layout_and_other_columns(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, "  Title\n\né a  b\nc\tend\n"), (3, "a b c\n")]
    )
    actual = records(
        remove_repeated_passages(
            corpus.with_clashing_columns(docs, "N_WORDS"), window=3
        )
    )
    expected = [("a b c", 3), ("  Title\n\né end\n", 6), ("", 3)]
    assert_same_rows(
        only(actual, "text", "n_words"),
        [dict(text=text, n_words=count) for text, count in expected],
    )
    corpus.assert_clashing_columns_preserved(actual)


def test_joins_words_with_single_spaces_when_keep_layout_is_false(spark, rows):
    result_df = remove_repeated_passages(
        documents(spark, rows).drop("source"), keep_layout=False
    )
    expected = list(reference_substring_dedup(rows, 13))
    assert_same_rows(
        result_df,
        [
            row if row["text"] is None else row | {"text": " ".join(row["text"])}
            for row in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@settings(deadline=None, max_examples=300)
@given(
    *[st.lists(st.integers(0, 3), min_size=size, max_size=40) for size in (1, 0, 0)],
    st.integers(0, 1000),
)
def test_window_anchor_is_independent_of_context(
    passage, prefix, suffix, alphabet_offset
):
    def compute_anchor(words, start):
        return compute_window_anchors(
            mix64(np.array(words, np.uint64) + np.uint64(alphabet_offset)),
            np.array([start]),
            len(passage),
        )

    assert compute_anchor(prefix + passage + suffix, len(prefix)) == compute_anchor(
        passage, 0
    )


def test_recompression_shrinks_text_and_long_overlaps_share_high_level_symbols():
    word_hashes = mix64(np.arange(3000, dtype=np.uint64))
    left, right = (
        list(recompress(part))[19] for part in (word_hashes[:2000], word_hashes[1000:])
    )
    assert len(left.name) < 200
    assert len(np.intersect1d(left.name, right.name)) > len(left.name) / 3


def test_produces_far_fewer_distinct_anchors_than_windows():
    anchors = compute_window_anchors(
        mix64(np.arange(10_000, dtype=np.uint64)), np.arange(9988), 13
    )
    assert len(np.unique(anchors)) < len(anchors) / 3
