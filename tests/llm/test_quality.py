"""Tests for the quality model: Bradley-Terry fitting, held-out accuracy, and the quantile threshold."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from playlens.llm import quality
from playlens.llm.bradley_terry import SparseMatrix, fit_bradley_terry
from playlens.llm.quality import RAW_SCORE_STEP, fit_quality_model, fit_to_preferences
from playlens.llm.text_features import (
    CHARACTER_CLASSES,
    N_BUCKETS,
    N_FEATURES,
    NGRAM_PRIOR,
    NGRAM_SCALE,
    build_feature_rows,
    compute_raw_scores,
)
from playlens.llm.words import Words
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, records

LABELS_SCHEMA = "doc_id bigint, quality int"
PREFERENCES_SCHEMA = "preferred_id bigint, other_id bigint"


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic prose, deliberately corrupting every fourth document in one of three ways."""
    rng = random.Random(1)
    corruptions = [
        lambda words: words[:4] * 20,
        lambda words: [f"{w.upper()}!!" for w in words],
        lambda words: "|".join(words),
    ]

    def generate_text(doc_id):
        words = [
            word + rng.choice(["", "", "", ",", "."])
            for word in generate_words(rng, rng.randrange(20, 200), 300)
        ]
        return " ".join(rng.choice(corruptions)(words) if doc_id % 4 == 0 else words)

    return [(doc_id, generate_text(doc_id)) for doc_id in range(600)]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    return spark.createDataFrame(
        [
            *valid_labels,
            *valid_labels[:9],
            (300, None),
            (None, 0),
            (10**6, 1),
            (301, 7),
        ],
        LABELS_SCHEMA,
    )


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark, rows, labels):
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, rows[1][1]), rows[1]]
    docs = corpus.with_clashing_columns(
        documents(spark, rows + edge_case_rows), "score", "quality", "features"
    )
    model = fit_quality_model(docs, labels, max_examples=40)
    scored_rows = records(model.score(docs))
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_case_rows)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(200, 600)]
        )
        > 0.98
    )
    assert (scores[None], scores[1000]) == (scores[1], scores[1001])
    corpus.assert_clashing_columns_preserved(scored_rows)
    assert records(model.accepted(docs)) == [
        row | {"score": "mine"} for row in scored_rows if row["score"] >= 0.5
    ]


def test_explicit_quantile_is_computed_over_all_documents(spark, rows, labels):
    docs = documents(spark, rows)
    model = fit_quality_model(docs, labels, quantile=0.6)
    assert 0.55 < model.quantile <= 0.6
    assert model.accepted(docs).count() == round(len(rows) * (1 - model.quantile))


def test_learns_ranking_from_noisy_preferences_without_labels(spark, rows):
    rng = random.Random(3)
    pairs = [
        (4 * rng.randrange(50) + rng.randrange(1, 4), 4 * rng.randrange(50))
        for _ in range(900)
    ]
    noisy_pairs = [pair[::-1] if rng.random() < 0.03 else pair for pair in pairs]
    preferences = spark.createDataFrame(
        [*noisy_pairs, *noisy_pairs[:9], (None, 1), (2, 2), (10**6, 3)],
        PREFERENCES_SCHEMA,
    )
    docs = corpus.with_clashing_columns(documents(spark, rows), "features", "other_id")
    model = fit_to_preferences(docs, preferences, quantile=0.25, max_pairs=700)
    accepted_ids = {row["doc_id"] for row in records(model.accepted(docs))}
    assert (
        np.mean(
            [(doc_id in accepted_ids) == (doc_id % 4 > 0) for doc_id in range(200, 600)]
        )
        > 0.98
    )


def test_accepts_all_documents_when_no_preference_pair_is_valid(spark, rows):
    docs = documents(spark, rows[:3])
    preferences = spark.createDataFrame([(None, 1), (2, 2), (9, 0)], PREFERENCES_SCHEMA)
    assert (
        fit_to_preferences(docs, preferences, quantile=0.5).accepted(docs).count() == 3
    )


@pytest.mark.parametrize("count", [0, 3], ids=["empty", "one_label"])
def test_accepts_all_documents_when_training_data_is_insufficient(spark, rows, count):
    docs = documents(spark, rows[:count])
    model = fit_quality_model(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert [row["score"] for row in records(model.score(docs))] == [0.5] * count


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(2)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    # Pair each example with the last one, an all-zero baseline.
    examples = SparseMatrix(*differences.nonzero(), differences.ravel(), (40_001, 3))
    indices = np.arange(40_000)
    fitted_weights = fit_bradley_terry(
        examples,
        np.where(first_wins, indices, 40_000),
        np.where(first_wins, 40_000, indices),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def features_by_hand(text):
    data = (text or "").encode()
    cased_words = data.split()
    words = data.lower().split()
    char_classes = [chars.encode() for chars in CHARACTER_CLASSES.values()]

    def fraction(flags, total=len(words)):
        return sum(flags) / max(total, 1)

    def duplicate_ngram_fraction(size):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        return fraction([len(ngrams) - len(set(ngrams))], len(ngrams))

    surface_features = [
        fraction((byte in chars for byte in data), len(data)) for chars in char_classes
    ]
    surface_features += [
        fraction(word[-1] in chars for word in cased_words)
        for chars in char_classes[:-1]
    ]
    surface_features += [
        fraction(word[:1].isupper() for word in cased_words),
        fraction(len(word) <= 3 for word in words),
    ]
    surface_features += [
        fraction(len(word) > 20 for word in words),
        fraction(word == next_word for word, next_word in zip(words, words[1:])),
    ]
    surface_features += [
        duplicate_ngram_fraction(1),
        duplicate_ngram_fraction(2),
        duplicate_ngram_fraction(5),
        1 / (len(words) + 1),
    ]
    word_buckets = [
        2**15 + (word_hash >> 49)
        for word_hash in Words(pa.array([data])).hashes(fold_case=True).tolist()
    ]
    trigram_buckets = [
        int.from_bytes(data[i : i + 3], "little") * 0x9E3779B1 % 2**32 >> 17
        for i in range(len(data) - 2)
    ]
    ngram_features = np.zeros(N_BUCKETS)
    for buckets in (word_buckets, trigram_buckets):
        np.add.at(ngram_features, buckets, NGRAM_SCALE / (len(buckets) + NGRAM_PRIOR))
    return np.append(ngram_features, np.sqrt(surface_features))


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [
        "a",
        "",
        "a A",
        "a b c",
        *EDGE_CASE_TEXTS[1:],
        "word " * 50_000 + "!" * 1000,
        "ab",
    ]
    expected = np.array(list(map(features_by_hand, texts)))
    weights = np.random.default_rng(4).normal(size=N_FEATURES)
    sparse = build_feature_rows(pa.array(texts))
    dense = np.zeros_like(expected)
    np.add.at(dense, (sparse.rows, sparse.columns), sparse.values)
    assert np.allclose(dense, expected)
    batch_scores = compute_raw_scores(pa.array(texts), weights)
    assert batch_scores == pytest.approx(expected @ weights)
    assert batch_scores.tolist() == [
        compute_raw_scores(pa.array([text]), weights)[0] for text in texts
    ]


def test_scores_and_threshold_are_consistent_with_model_weights(
    spark, rows, labels, monkeypatch
):
    monkeypatch.setattr(quality, "BLOCK_EXAMPLES", 60)
    input_rows = [
        *rows,
        *rows[:8],
        (1000, None),
        (None, rows[0][1]),
        (None, rows[1][1]),
        (1, rows[4][1]),
    ]
    docs = documents(spark, input_rows)
    model = fit_quality_model(docs, labels, quantile=0.3)
    raw_scores = np.array(
        [
            round(features_by_hand(text) @ model.weights / RAW_SCORE_STEP)
            * RAW_SCORE_STEP
            for _, text in input_rows
        ]
    )
    min_accepted_score = max(
        value for value in raw_scores if np.mean(raw_scores < value) <= 0.3
    )
    assert (
        model.threshold
        == (min_accepted_score + raw_scores[raw_scores < min_accepted_score].max()) / 2
    )
    scores = (1 / (1 + np.exp(model.threshold - raw_scores))).tolist()
    assert_same_rows(
        model.corpus_scores(),
        [dict(doc_id=row[0], score=score) for row, score in zip(input_rows, scores)],
    )
    expected_accepted = [
        dict(doc_id=doc_id, text=text, source=None)
        for (doc_id, text), score in zip(input_rows, scores)
        if score >= 0.5
    ]
    assert_same_rows(model.accepted_of_corpus(docs), expected_accepted)


def test_training_ignores_document_with_conflicting_labels(spark, rows):
    model = fit_quality_model(
        documents(spark, rows[:3]),
        spark.createDataFrame([(0, 0), (0, 1), (1, 1)], LABELS_SCHEMA),
    )
    assert not model.weights.any()


def test_rejects_prose_with_random_letters(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rng = random.Random(5)
    model = fit_quality_model(docs, spark.read.parquet(f"{medium_dir}/labels.parquet"))

    # Deliberately corrupt accepted documents while preserving case, punctuation and word lengths.
    def randomize_letter(match):
        return rng.choice(
            string.ascii_lowercase if match[0].islower() else string.ascii_uppercase
        )

    accepted = records(model.accepted_of_corpus(docs))
    gibberish = documents(
        spark,
        [
            (row["doc_id"], re.sub("[A-Za-z]", randomize_letter, row["text"]))
            for row in accepted
        ],
    )
    assert model.accepted(gibberish).count() < 0.05 * len(accepted)
