"""Tests for pluggable translators, tokenizers and models, and for the trained text classifiers."""

import re
import time
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from playlens.jobs import ingest, sentiment, sentiment_sql
from playlens.jobs.handover import reviews_csv_round_trip
from playlens.models.translation_service import make_service_translator
from playlens.plans import language
from playlens.plans.sentiment import SentimentModel
from playlens.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def few_reviews(tmp_path):
    texts = ["Bueno, BUENO  juego!", "malo", "a good game", None]
    words = [
        ("bueno", "es", "good"),
        ("malo", "es", "bad"),
        ("good", "es", "again"),
        ("good", "en", None),
    ]
    write_table(
        tmp_path,
        "glossary",
        [
            dict(token=token, lang=lang, english=english)
            for token, lang, english in words
        ],
    )
    write_table(
        tmp_path, "sentiment_lexicon", [dict(token="good", neg=0, neu=0, pos=1)]
    )
    rows = [
        dict(review_id=i, review=text, loaded_at=datetime(2016, 1, 1))
        for i, text in enumerate(texts)
    ]
    return write_table(tmp_path, "reviews", rows)


def test_words_are_replaced_in_place_and_only_once(spark, few_reviews):
    assert collect_sorted_tuples(sentiment.translate_reviews(spark, few_reviews)) == [
        (0, "es", "good, good  juego!", 2),
        (1, "es", "bad", 1),
        (2, "en", "a good game", 0),
        (3, None, None, 0),
    ]


def test_custom_translator_receives_only_non_english_reviews_and_failures_keep_original(
    spark, few_reviews
):
    def fake_translator(df):
        return df.select(
            "review_id", F.when(F.col("review") != "malo", "translated").alias("text")
        )

    translated = sentiment.translate_reviews(
        spark, few_reviews, translator=fake_translator
    )
    assert [text for _, _, text, _ in collect_sorted_tuples(translated)] == [
        "translated",
        "malo",
        "a good game",
        None,
    ]


def test_custom_tokenizer_and_chunk_length(spark, few_reviews):
    chunks = sentiment.chunk_reviews(
        spark, few_reviews, tokenize=lambda text: F.split(text, ""), length=3
    )
    assert collect_sorted_tuples(chunks.filter("review_id = 1")) == [
        (1, 0, 3, "m a l"),
        (1, 1, 1, "o"),
    ]


def test_custom_sentiment_model(spark, few_reviews):
    negative_model = SentimentModel(
        lambda chunks: chunks.selectExpr("*", "1D AS neg", "0D AS neu", "0D AS pos")
    )
    labelled = sentiment.label_review_sentiment(
        spark, few_reviews, model=negative_model
    )
    assert [row[-1] for row in collect_sorted_tuples(labelled)] == [0, 0, 0, 1]


def test_reviews_are_labelled_from_csv(spark, small_dir, out_dir):
    reviews_csv_round_trip(spark, small_dir, out_dir)
    sentiment.label_review_sentiment(spark, small_dir, out_dir, reviews_dir=out_dir)
    assert_matches_sql(
        Tables(spark, out_dir).read("review_sentiment"),
        small_dir,
        sentiment_sql.LABELLED_REVIEWS,
    )


def test_cleaned_reviews_are_assigned_ids_in_dump_order(spark, small_dir, out_dir):
    cleaned = collect_sorted_tuples(
        ingest.clean_reviews(spark, small_dir, out_dir).drop("review")
    )
    labelled = sentiment.label_review_sentiment(
        spark, small_dir, out_dir, reviews_dir=out_dir
    )
    assert [row[:-1] for row in collect_sorted_tuples(labelled)] == [
        (i, *row[2:]) for i, row in enumerate(cleaned, 1)
    ]


def test_service_translator_deduplicates_rate_limits_and_keeps_original_on_failure(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls.txt"

    # Fake translation service that logs the timestamp of each call.
    def fake_client(text, lang):
        with call_log_path.open("a") as log:
            log.write(f"{time.time()}\n")
        if text == "hangs":
            time.sleep(5)
        return {
            "uno": "one",
            "dos": "two",
            "tres": "three",
            "nada": None,
            "hangs": "too late",
        }[text]

    reviews = ["uno", "uno", "dos", "tres", "nada", "hangs", "unknown"]
    reviews_df = spark.createDataFrame(
        list(enumerate(reviews)), "review_id bigint, review string"
    )
    translator = make_service_translator(
        lambda: fake_client, requests_per_second=4, connections=2, timeout_seconds=0.3
    )
    translated = language.translate(
        reviews_df.withColumn("lang", F.lit("es")), translator
    )
    for _ in range(2):
        assert [row[2] for row in collect_sorted_tuples(translated)] == [
            "one",
            "one",
            "two",
            "three",
            "nada",
            "hangs",
            "unknown",
        ]
    call_times = sorted(map(float, call_log_path.read_text().split()))
    assert len(call_times) == 6
    assert all(
        later - earlier > 0.45 for earlier, later in zip(call_times, call_times[2:])
    )


def test_character_model_detects_language(spark, medium_dir):
    def fake_translator(df):
        return df.select("review_id", F.upper("review").alias("text"))

    rows = records(
        sentiment.translate_reviews_with_model(
            spark, medium_dir, translator=fake_translator
        )
    )
    reference = {
        row["review_id"]: row
        for row in run_sql(medium_dir, sentiment_sql.LANGUAGES).to_pylist()
    }
    confident_rows = [row for row in rows if reference[row["review_id"]]["hits"] > 3]
    matches = [
        row["lang"] == reference[row["review_id"]]["lang"] for row in confident_rows
    ]
    assert len(rows) == len(reference)
    assert sum(matches) > 0.97 * len(matches)
    assert all(row["translated"] == (row["lang"] not in ("en", None)) for row in rows)


def test_language_detector_is_accurate_on_unseen_reviews(spark, medium_dir, out_dir):
    langs_by_token = defaultdict(list)
    for word in read_table(medium_dir, "glossary"):
        langs_by_token[word["token"]].append(word["lang"])
    texts = {
        row["review_id"]: row["review"] or ""
        for row in read_table(medium_dir, "reviews")
    }
    actual = records(sentiment.train_language_detector(spark, medium_dir, out_dir))
    correct_by_split = defaultdict(list)
    assert sorted(row["review_id"] for row in actual) == sorted(texts)
    for row in actual:
        text = texts[row["review_id"]]
        hits = Counter(
            lang
            for token in re.findall(r"[\w']+", text)
            for lang in langs_by_token[token.lower()]
        )
        (top_lang, top_count), (_, second_count) = [
            *hits.most_common(),
            (None, 0),
            (None, 0),
        ][:2]
        label = top_lang if top_count >= max(3, 2 * second_count) else None
        split = (
            "unlabelled"
            if label is None
            else "train" if row["review_id"] % 5 else "test"
        )
        assert (row["label"], row["split"]) == (label, split)
        assert (row["predicted"] is None) == (not any(map(str.isalpha, text)))
        if top_count > second_count:
            correct_by_split[split].append(row["predicted"] == top_lang)
    assert mean(correct_by_split["test"]) >= 0.95
    assert mean(correct_by_split["unlabelled"]) >= 0.8


def test_sentiment_classifier_beats_majority_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    reviews = {row["review_id"]: row for row in read_table(medium_dir, "reviews")}
    actual = collect_sorted_tuples(
        sentiment.train_sentiment_classifier(spark, medium_dir)
    )
    labels = {split: [] for split in ("train", "test", "unlabelled")}
    for review_id, split, predicted in actual:
        labels[split].append((reviews[review_id]["sentiment_analysis"], predicted))
        assert predicted == 1 or reviews[review_id]["review"] not in (None, "", "1")
    majority_label = Counter(label for label, _ in labels["train"]).most_common(1)[0][0]
    gain = sum(
        (label == predicted) - (label == majority_label)
        for label, predicted in labels["test"]
    )
    assert len(actual) == len(reviews)
    assert gain / len(labels["test"]) > 0.05

    test_ids = {review_id for review_id, split, _ in actual if split == "test"}
    relabelled = [
        row | {"sentiment_analysis": 0} if review_id in test_ids else row
        for review_id, row in reviews.items()
    ]
    assert (
        collect_sorted_tuples(
            sentiment.train_sentiment_classifier(
                spark, write_table(tmp_path, "reviews", relabelled)
            )
        )
        == actual
    )
