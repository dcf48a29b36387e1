"""Language detection and English translation for reviews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import evaluate_once
from playlens.functions.text import extract_token_separators, tokens, extract_raw_tokens
from playlens.operators.dictionary import Dictionary
from playlens.operators.sizing import spread

ENGLISH = "en"

# A confident detection needs at least MIN_LANGUAGE_HITS hits and MIN_LANGUAGE_LEAD times the runner-up's hits.
MIN_LANGUAGE_HITS = 3
MIN_LANGUAGE_LEAD = 2

# Takes (review_id, lang, review) and returns (review_id, text), optionally with n_replaced. A review that is
# missing from the result, or has null text, counts as a failed translation.
Translator = Callable[[DataFrame], DataFrame]


class Glossary:
    """A ``(token, lang, english)`` lookup table of any size."""

    def __init__(self, words: DataFrame):
        senses = F.sort_array(F.collect_set(F.struct("lang", "english"))).alias("value")
        self._dictionary = Dictionary(
            words.dropna(subset="lang")
            .groupBy(F.col("token").alias("word"))
            .agg(senses)
        )

    def with_senses(self, texts: DataFrame) -> DataFrame:
        """Add a ``senses`` column with the ``(lang, english)`` entries of each ``review`` token, or null if unknown."""
        return self._dictionary.look_up(
            texts, ["review_id"], tokens(F.col("review")), "senses"
        )


def prepare_review_texts(reviews: DataFrame) -> DataFrame:
    """Select ``(review_id, review)`` and repartition for tokenization."""
    return spread(reviews.select("review_id", "review"), "review_id")


def rank_languages(senses: Column) -> Column:
    """Rank matched languages by ``hits`` descending, then by code. A token is a hit for each of its languages."""

    def rank_by_hits(langs: Column) -> Column:
        def count_hits(lang: Column) -> Column:
            hits = F.size(langs) - F.size(F.array_remove(langs, lang))
            return F.struct(
                (-hits).alias("order"), lang.alias("lang"), hits.alias("hits")
            )

        return F.sort_array(F.transform(F.array_distinct(langs), count_hits))

    return evaluate_once(F.flatten(F.array_compact(senses))["lang"], rank_by_hits)


def likeliest_language(senses: Column) -> Column:
    """Return the language with the most token hits, or null if no token matches."""
    return F.get(rank_languages(senses), 0)["lang"]


def detect_confident_language(senses: Column) -> Column:
    """Return the top language if it meets the confidence thresholds, otherwise null."""

    def select_if_confident(ranking: Column) -> Column:
        first = F.get(ranking, 0)
        second = F.get(ranking, 1)
        return F.when(
            first["hits"]
            >= F.greatest(MIN_LANGUAGE_LEAD * second["hits"], F.lit(MIN_LANGUAGE_HITS)),
            first["lang"],
        )

    return evaluate_once(rank_languages(senses), select_if_confident)


def translate_word_by_word(review: Column, senses: Column, lang: Column) -> Column:
    """Translate each token and return ``(text, n_replaced)``, preserving unknown words and separators."""

    def translate_token(token_senses: Column) -> Column:
        return F.get(F.filter(token_senses, lambda sense: sense["lang"] == lang), 0)[
            "english"
        ]

    def rebuild_text(translations: Column) -> Column:
        words = F.zip_with(
            translations,
            extract_raw_tokens(review),
            lambda english, raw: F.coalesce(english, raw),
        )
        text = F.array_join(
            F.zip_with(
                extract_token_separators(review),
                words,
                lambda sep, word: F.concat_ws("", sep, word),
            ),
            "",
        )
        return F.struct(
            text.alias("text"),
            F.size(F.array_compact(translations)).alias("n_replaced"),
        )

    return evaluate_once(F.transform(senses, translate_token), rebuild_text)


def detect_language(texts: DataFrame, glossary: Glossary) -> DataFrame:
    """Return each review's most likely language as ``(review_id, lang, hits, n_tokens)``."""
    senses = F.col("senses")
    top_language = F.inline_outer(F.slice(rank_languages(senses), 1, 1))
    ranked = glossary.with_senses(texts).select(
        "review_id", top_language, F.size(senses).alias("n_tokens")
    )
    return ranked.drop("order").fillna({"hits": 0})


def translate(detected: DataFrame, translator: Glossary | Translator) -> DataFrame:
    """Return ``(review_id, lang, text, n_replaced, translated)`` for every ``(review_id, lang, review)`` row.

    Only reviews detected as non-English are passed to the translator. All other reviews, and failed
    translations, keep their original text. A glossary reuses the ``senses`` column if it is present.
    """
    is_non_english = F.coalesce(F.col("lang") != ENGLISH, F.lit(False))
    if isinstance(translator, Glossary):
        enriched = (
            detected
            if "senses" in detected.columns
            else translator.with_senses(detected)
        )
        translation = F.when(
            is_non_english,
            F.array(
                translate_word_by_word(F.col("review"), F.col("senses"), F.col("lang"))
            ),
        )
        with_translations = enriched.select("*", F.inline_outer(translation))
    else:
        non_english = detected.filter(is_non_english).select(
            "review_id", "lang", "review"
        )
        results = translator(non_english)
        n_replaced = (
            F.col("n_replaced") if "n_replaced" in results.columns else F.lit(0)
        )
        with_translations = non_english.join(
            results.select("review_id", "text", n_replaced.alias("n_replaced")),
            "review_id",
            "left",
        )
        with_translations = with_translations.unionByName(
            detected.filter(~is_non_english), allowMissingColumns=True
        )
    is_translated = F.col("text").isNotNull()
    return with_translations.select(
        "review_id",
        "lang",
        F.coalesce("text", "review").alias("text"),
        F.when(is_translated, F.col("n_replaced")).otherwise(0).alias("n_replaced"),
        is_translated.alias("translated"),
    )
