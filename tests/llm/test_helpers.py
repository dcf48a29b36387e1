"""Tests for word arrays, spans, prefiltered joins and duplicate key detection."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import repeats, spans
from playlens.llm.words import Words, mix64, slices
from tests.llm.corpus import positions_to_spans, documents, split_words
from tests.support import evaluate, largest_partition_fraction, collect_sorted_tuples


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbÉé😀\0\x08\x0e\xa0 \t\n\v\f\r", max_size=40), min_size=2, max_size=8
    ),
    st.booleans(),
)
def test_tokenization_matches_reference_and_hashes_identify_words(texts, fold_case):
    words = Words(pa.array(texts)[1:])
    expected = [word.encode() for text in texts[1:] for word in split_words(text)]
    assert [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    normalized = [word.lower() if fold_case else word for word in expected]
    hashes = words.hashes(fold_case).tolist()
    assert len(set(zip(normalized, hashes))) == len(set(normalized)) == len(set(hashes))


def test_slices_limit_size_without_splitting_texts():
    assert slices(pa.array(["ab", "cd", "e" * 9, "", "f"]), size=4) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_merges_overlapping_and_adjacent_spans(spark):
    span_lists = [
        [],
        [(4, 7), (0, 3), (1, 4), (1, 4), (8, 11)],
        [(0, 9), (1, 2), (4, 5), (10, 11)],
    ]
    merged = evaluate(spark, spans.merged, span_lists, spans.SPANS_TYPE)
    expected = [
        positions_to_spans(pos for span in span_list for pos in range(*span))
        for span_list in span_lists
    ]
    assert [[span.asDict() for span in span_list] for span_list in merged] == expected


@pytest.mark.parametrize("fanout", [5, 64], ids=["three_hops", "one_hop"])
def test_finds_hot_key_duplicates_without_partition_skew(
    spark, as_if_large, monkeypatch, fanout
):
    monkeypatch.setattr(repeats, "MAX_FANOUT", fanout)

    def extract_keys(batch):
        doc_ids = batch["doc_id"].to_numpy()
        keys = mix64(np.where(doc_ids % 3 == 0, 0, doc_ids % 5000).view(np.uint64))
        return {"key": keys, "check": mix64(keys), "doc_id": doc_ids}

    docs_df = documents(spark, [(doc_id, "") for doc_id in range(6000)])
    keys = [doc_id % 5000 if doc_id % 3 else 0 for doc_id in range(6000)]
    counts = Counter(keys)
    first_id_by_key = {key: doc_id for doc_id, key in reversed(list(enumerate(keys)))}
    candidates_df = repeats.find_duplicate_candidates(
        docs_df, extract_keys, {}, buckets=64
    )
    assert collect_sorted_tuples(candidates_df.select("doc_id")) == [
        (doc_id,) for doc_id, key in enumerate(keys) if counts[key] > 1
    ]
    assert largest_partition_fraction(candidates_df) < 0.3
    duplicates_df = repeats.find_later_duplicates(docs_df, extract_keys, {}, buckets=64)
    assert collect_sorted_tuples(duplicates_df) == [
        (doc_id,) for doc_id, key in enumerate(keys) if doc_id > first_id_by_key[key]
    ]
