"""Review text jobs: language detection, translation and sentiment analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.sentiment import is_labelled
from playlens.functions.text import tokens
from playlens.jobs import inputs
from playlens.models import pretrained, text_classifier
from playlens.operators.sizing import spread
from playlens.plans import language, sentiment
from playlens.plans.language import Translator
from playlens.plans.reviews import with_review_ids
from playlens.plans.sentiment import CHUNK_TOKENS, SentimentModel, Tokenizer
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each review's language from its glossary matches."""
    data = Tables(spark, data_dir)
    return language.detect_language(
        language.prepare_review_texts(data.read("reviews")), inputs.glossary(data)
    )


def translate_reviews(
    spark: SparkSession, data_dir: str, *, translator: Translator | None = None
) -> DataFrame:
    """Translate each review to English, word by word by default. A failed translation keeps the original text."""
    data = Tables(spark, data_dir)
    return sentiment.translate_to_english(
        data.read("reviews"), inputs.glossary(data), translator
    ).drop("translated")


def translate_reviews_with_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    translator: Translator,
) -> DataFrame:
    """Detect languages statistically, translate with an external ``translator``, and write ``translated_reviews``.

    Uses the same detector as ``train_language_detector``. If ``out_dir`` already has one, it is reused as is and
    only the reviews are read. Use ``make_service_translator`` to wrap a service with a rate limit.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    texts = language.prepare_review_texts(data.read("reviews"))
    if not out.has("language_detector"):
        _store_language_detector(_with_language_labels(texts, data), out)
    languages = materialize(
        text_classifier.predict_language(out.read("language_detector"), texts)
    )
    translated = language.translate(texts.join(languages, "review_id"), translator)
    return out.write("translated_reviews", translated.drop("n_replaced"))


def train_language_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a detector on reviews that the glossary labels confidently, and predict every review's language.

    The saved ``language_detector`` uses character n-gram counts, so it needs no glossary and also handles reviews
    with no known words. A fifth of the confidently labelled reviews is held out for testing.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    labelled = _with_language_labels(
        language.prepare_review_texts(data.read("reviews")), data
    )
    return text_classifier.predict_language(
        _store_language_detector(labelled, out), labelled, "predicted"
    )


def chunk_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenize: Tokenizer = tokens,
    length: int = CHUNK_TOKENS,
) -> DataFrame:
    """Split each review into chunks that fit a sentiment model's token limit."""
    chunks = sentiment.chunk_tokens(
        language.prepare_review_texts(Tables(spark, data_dir).read("reviews")),
        tokenize,
        length,
    )
    text = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return chunks.select(
        "review_id", "chunk", F.size("tokens").alias("n_tokens"), text.alias("text")
    )


def classify_sentiment(
    spark: SparkSession, data_dir: str, *, model: SentimentModel | None = None
) -> DataFrame:
    """Score and label each review without translating it, using the sentiment lexicon by default."""
    data = Tables(spark, data_dir)
    reviews = data.read("reviews")
    model = model or inputs.load_sentiment_model(data)
    return sentiment.classify(
        reviews.select("review_id"), language.prepare_review_texts(reviews), model
    )


def pool_chunk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an external model's chunk scores and pool them into one label per review."""
    return sentiment.pool_scores(
        Tables(spark, data_dir)
        .read("chunk_scores")
        .dropDuplicates(["review_id", "chunk"])
    )


def label_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reviews_dir: str | None = None,
    translator: Translator | None = None,
    model: SentimentModel | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Translate and label every review, and write the reviews without their text to ``review_sentiment.csv``.

    Reviews are read from a table or CSV in ``data_dir``, or in ``reviews_dir`` if given (e.g. the output of
    ``clean_reviews``). Scoring uses ``model``, falling back to the pretrained model under ``model_path`` and then
    to the sentiment lexicon.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    reviews = Tables(spark, reviews_dir or data_dir).read("reviews")
    if "review_id" not in reviews.columns:
        reviews = with_review_ids(reviews)
    model = model or inputs.load_sentiment_model(data, model_path)
    return _write_labels(
        sentiment.translate_and_label(
            reviews, inputs.glossary(data), model, translator
        ),
        out,
    )


def label_reviews_pretrained(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, model_path: str
) -> DataFrame:
    """Label all reviews, untranslated, with the ONNX model in ``model_path``, and write ``review_sentiment.csv``."""
    reviews = Tables(spark, data_dir).read("reviews")
    model = pretrained.load_sentiment_model(spark, model_path)
    labelled = sentiment.label_reviews(
        reviews, language.prepare_review_texts(reviews), model
    )
    return _write_labels(labelled, Tables.for_output(spark, out_dir))


def translation_gain_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per language, how much translating before classification improves agreement with the stored labels."""
    data = Tables(spark, data_dir)
    return sentiment.measure_translation_gain(
        data.read("reviews"), inputs.glossary(data), inputs.load_sentiment_model(data)
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on four fifths of the labelled reviews, save it, and label all reviews with it."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    reviews = spread(
        data.read("reviews").select("review_id", "review", "sentiment_analysis"),
        "review_id",
    )
    split = text_classifier.assign_review_split(
        is_labelled(F.col("sentiment_analysis"))
    )
    model = out.write(
        "sentiment_classifier",
        text_classifier.train_sentiment(reviews.filter(split == "train")),
    )
    return text_classifier.predict_sentiment(
        model, reviews.select("review_id", split.alias("split"), "review")
    )


def _with_language_labels(texts: DataFrame, data: Tables) -> DataFrame:
    texts_with_senses = inputs.glossary(data).with_senses(texts)
    labelled = texts_with_senses.withColumn(
        "label", language.detect_confident_language(F.col("senses"))
    ).drop("senses")
    return labelled.withColumn(
        "split", text_classifier.assign_review_split(F.col("label").isNotNull())
    )


def _store_language_detector(labelled: DataFrame, out: Tables) -> DataFrame:
    return out.write(
        "language_detector",
        text_classifier.train_language(labelled.filter(F.col("split") == "train")),
    )


def _write_labels(labelled: DataFrame, out: Tables) -> DataFrame:
    labelled = materialize(labelled)
    out.write_csv("review_sentiment", labelled)
    return labelled
