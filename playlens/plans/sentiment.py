"""Sentiment classification: split each review into chunks, score the chunks, and pool the scores."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import cut, evaluate_once
from playlens.functions.numbers import nan_to_null
from playlens.functions.sentiment import (
    NEUTRAL,
    SCORE_COLUMNS,
    is_labelled,
    label_from_scores,
)
from playlens.functions.text import EMPTY_REVIEW, tokens
from playlens.operators.dictionary import Dictionary
from playlens.plans import language
from playlens.plans.language import Glossary, Translator
from playlens.sources.scratch import materialize

# Maximum chunk length: the model's 512-token limit minus its two special tokens.
CHUNK_TOKENS = 510

# Fallback neutral score for a chunk that could not be scored.
FAILED_CHUNK_NEUTRAL_SCORE = 0.6

Tokenizer = Callable[[Column], Column]


class SentimentModel(NamedTuple):
    """A sentiment scoring function with its tokenizer and chunk length.

    ``tokenize`` turns a text column into an array column. ``score`` takes ``(review_id, chunk, tokens)`` and
    returns ``(review_id, chunk, neg, neu, pos)`` for every chunk, with null scores on failure.
    """

    score: Callable[[DataFrame], DataFrame]
    tokenize: Tokenizer = tokens
    chunk_length: int = CHUNK_TOKENS


def build_lexicon_model(lexicon: DataFrame) -> SentimentModel:
    """Build a model that scores chunks by normalized lexicon weights. Chunks with no matches get null scores."""
    weights = Dictionary(
        lexicon.select("token", F.struct(*SCORE_COLUMNS)).toDF("word", "value")
    )

    def sum_weights(matches: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.array(
            F.struct(
                *[
                    F.aggregate(matches[name], zero, lambda acc, x: acc + x).alias(name)
                    for name in SCORE_COLUMNS
                ]
            )
        )

    def score(chunks: DataFrame) -> DataFrame:
        chunks = chunks if weights.fits_the_map() else materialize(chunks)
        with_weights = weights.look_up(
            chunks, ["review_id", "chunk"], F.col("tokens"), "weights"
        )
        sums = F.inline(evaluate_once(F.array_compact("weights"), sum_weights))
        total = sum(map(F.col, SCORE_COLUMNS))
        normalized_scores = [
            F.when(total > 0, F.col(name) / total).alias(name) for name in SCORE_COLUMNS
        ]
        return with_weights.select("review_id", "chunk", sums).select(
            "review_id", "chunk", *normalized_scores
        )

    return SentimentModel(score)


def chunk_tokens(
    texts: DataFrame, tokenize: Tokenizer = tokens, chunk_length: int = CHUNK_TOKENS
) -> DataFrame:
    """Tokenize each review and split it into ``(review_id, chunk, tokens)`` rows, with chunks numbered from 0."""
    tokenized = texts.select("review_id", tokenize(F.col("review")).alias("all_tokens"))
    return tokenized.select(
        "review_id",
        F.posexplode(cut(F.col("all_tokens"), chunk_length)).alias("chunk", "tokens"),
    )


def pool_scores(chunk_scores: DataFrame) -> DataFrame:
    """Aggregate chunk scores into unweighted means and a label per review.

    A chunk with any null or NaN score gets the fallback neutral score and is excluded from the other class means.
    """
    neg, neu, pos = (nan_to_null(F.col(name)) for name in SCORE_COLUMNS)
    is_scored = neg.isNotNull() & neu.isNotNull() & pos.isNotNull()
    pooled = chunk_scores.groupBy("review_id").agg(
        F.count("*").cast("int").alias("n_chunks"),
        F.count_if(~is_scored).cast("int").alias("n_failed"),
        F.avg(F.when(is_scored, neg)).alias("neg"),
        F.avg(F.when(is_scored, neu).otherwise(FAILED_CHUNK_NEUTRAL_SCORE)).alias(
            "neu"
        ),
        F.avg(F.when(is_scored, pos)).alias("pos"),
    )
    return pooled.withColumn(
        "sentiment_analysis", label_from_scores(*map(F.col, SCORE_COLUMNS))
    )


def classify(reviews: DataFrame, texts: DataFrame, model: SentimentModel) -> DataFrame:
    """Score ``texts`` and join the scores and labels to ``reviews``. Empty or missing text is labelled neutral."""
    normalized_texts = texts.withColumn(
        "review", F.nullif("review", F.lit(EMPTY_REVIEW))
    )
    pooled = pool_scores(
        model.score(chunk_tokens(normalized_texts, model.tokenize, model.chunk_length))
    )
    labels = pooled.select("review_id", *SCORE_COLUMNS, "sentiment_analysis")
    return reviews.join(labels, "review_id", "left").fillna(
        {"sentiment_analysis": NEUTRAL}
    )


def translate_to_english(
    reviews: DataFrame, glossary: Glossary, translator: Translator | None = None
) -> DataFrame:
    """Detect each review's language with the glossary and translate it. ``translator`` defaults to the glossary."""
    enriched = glossary.with_senses(language.prepare_review_texts(reviews))
    detected = enriched.withColumn("lang", language.likeliest_language(F.col("senses")))
    return language.translate(detected, translator or glossary)


def label_reviews(
    reviews: DataFrame, texts: DataFrame, model: SentimentModel
) -> DataFrame:
    """Replace each review's text with the sentiment label predicted from ``texts``."""
    without_text = reviews.select(
        "review_id", "user_id", "posted", "item_id", "recommend"
    )
    return classify(without_text, texts, model).drop(*SCORE_COLUMNS)


def translate_and_label(
    reviews: DataFrame,
    glossary: Glossary,
    model: SentimentModel,
    translator: Translator | None = None,
) -> DataFrame:
    """Replace each review's text with the sentiment label of its English translation."""
    english_texts = translate_to_english(reviews, glossary, translator).select(
        "review_id", F.col("text").alias("review")
    )
    return label_reviews(reviews, english_texts, model)


def measure_translation_gain(
    reviews: DataFrame, glossary: Glossary, model: SentimentModel
) -> DataFrame:
    """Count predictions that match the stored labels, with and without translation, per detected language."""
    labelled = reviews.filter(is_labelled(F.col("sentiment_analysis")))
    english_texts = translate_to_english(labelled, glossary)
    variants = {
        "plain": language.prepare_review_texts(labelled),
        "translated": english_texts.select("review_id", F.col("text").alias("review")),
    }
    labels = labelled.select("review_id", F.col("sentiment_analysis").alias("stored"))
    labels = labels.join(english_texts.select("review_id", "lang"), "review_id").fillna(
        {"lang": "unknown"}
    )
    for name, texts in variants.items():
        labels = (
            classify(labels, texts, model)
            .drop(*SCORE_COLUMNS)
            .withColumnRenamed("sentiment_analysis", name)
        )
    agreement_counts = [
        F.count_if(F.col(name) == F.col("stored")).alias(f"n_agree_{name}")
        for name in variants
    ]
    return labels.groupBy("lang").agg(
        F.count("*").alias("n_reviews"), *agreement_counts
    )
