"""Naive Bayes classifiers for review text: sentiment from words, and language from character trigrams.

A model is a table of ``(term, class, count)``. Training is one aggregation and prediction is one join, so the
vocabulary size is unbounded. With no training examples, every text gets neutral sentiment and a null language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.sentiment import NEUTRAL
from playlens.functions.text import EMPTY_REVIEW, has_letter, tokens
from playlens.operators.joins import lookup_join

# One in every N reviews is held out for the test set.
TEST_SPLIT_MODULUS = 5

# Appended once to every text, so its counts are the class sizes and act as the class prior.
_BIAS_TERM = "<text>"

# Log-likelihoods use fixed-point integers at this resolution, so sums do not depend on aggregation order.
_RESOLUTION = 1e-6


def assign_review_split(has_label: Column) -> Column:
    """Assign each review to ``train`` or ``test``, or to ``unlabelled`` if it has no label."""
    split = F.when(F.col("review_id") % TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return F.when(has_label, split).otherwise("unlabelled")


def train_sentiment(train_df: DataFrame) -> DataFrame:
    """Train a model that predicts ``sentiment_analysis`` from ``review``."""
    return _count_terms(train_df, _word_terms(), "sentiment_analysis")


def predict_sentiment(model: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace ``review`` with the ``predicted`` sentiment. Null or empty reviews are neutral."""
    return _predict_class(model, texts, _word_terms(), "predicted").fillna(
        {"predicted": NEUTRAL}
    )


def train_language(train_df: DataFrame) -> DataFrame:
    """Train a model that predicts the language in ``label`` from ``review``."""
    return _count_terms(train_df, _trigram_terms(), "label")


def predict_language(
    model: DataFrame, texts: DataFrame, output_col: str = "lang"
) -> DataFrame:
    """Replace ``review`` with the predicted language, which is null for text without letters."""
    return _predict_class(model, texts, _trigram_terms(), output_col)


def _word_terms() -> Column:
    review = F.col("review")
    return F.when(
        ~review.isin("", EMPTY_REVIEW), F.array_append(tokens(review), _BIAS_TERM)
    )


def _trigram_terms() -> Column:
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), F.lower("review"), F.lit(" ")), r"\P{L}+", " "
    )
    trigrams = F.regexp_extract_all(normalized, F.lit(r"(?=(.\S.))."), 1)
    return F.when(has_letter(F.col("review")), F.array_append(trigrams, _BIAS_TERM))


def _count_terms(df: DataFrame, terms: Column, label_col: str) -> DataFrame:
    return (
        df.select(F.explode(terms).alias("term"), F.col(label_col).alias("class"))
        .groupBy("term", "class")
        .count()
    )


def _predict_class(
    model: DataFrame, texts: DataFrame, terms: Column, output_col: str
) -> DataFrame:
    keys = [name for name in texts.columns if name != "review"]
    class_totals = sorted(model.groupBy("class").agg(F.sum("count")).collect())
    if not class_totals:
        return texts.select(
            *keys, F.lit(None).cast(model.schema["class"].dataType).alias(output_col)
        )
    vocab_size = model.select("term").distinct().count()

    def log_likelihood(label, total: int) -> Column:
        smoothed_count = 1 + F.sum(
            F.when(F.col("class") == label, F.col("count")).otherwise(0)
        )
        prob = F.when(F.col("term") == _BIAS_TERM, smoothed_count).otherwise(
            smoothed_count / (total + vocab_size)
        )
        return (F.log(prob) / _RESOLUTION).cast("bigint")

    weights = model.groupBy("term").agg(
        F.array(*[log_likelihood(*row) for row in class_totals]).alias("weights")
    )
    joined = lookup_join(
        texts.select(*keys, F.explode_outer(terms).alias("term")),
        weights,
        "term",
        "left",
    )
    scores = F.array(*[F.sum(F.col("weights")[i]) for i in range(len(class_totals))])
    best_index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    return joined.groupBy(*keys).agg(
        F.get(F.lit([label for label, _ in class_totals]), best_index).alias(output_col)
    )
