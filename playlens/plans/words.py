"""Review text statistics: word and phrase frequencies for word clouds, and repeated-word spam detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import adjacent_pairs
from playlens.functions.text import has_letter, tokens, extract_raw_tokens
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import top_n_groups, top_n
from playlens.operators.sizing import spread
from playlens.sources.scratch import materialize

WORD_CLOUD_SIZE = 200

# A bigram counts as a phrase when its log-likelihood ratio exceeds this threshold.
PHRASE_SCORE_THRESHOLD = 30.0


def remove_stop_words(df: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` is a stop word."""
    return lookup_join(
        df, stop_words.select(F.col("token").alias(column)), column, "left_anti"
    ).select(df.columns)


def word_frequencies(
    reviews: DataFrame, stop_words: DataFrame, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the ``n`` most frequent words, weighted relative to the highest count."""
    raw_tokens = spread(reviews.select("review")).select(
        F.explode(extract_raw_tokens(F.col("review"))).alias("typed")
    )
    # Referencing the count blocks pushdown, so tokens are processed once per distinct value, not per occurrence.
    word = F.when(F.col("count") > 0, F.lower("typed")).alias("word")
    return _with_relative_weight(
        _rank_by_frequency(
            raw_tokens.groupBy("typed").count().select(word, "count"),
            ["word"],
            stop_words,
            n,
        )
    )


def bigram_frequencies(
    reviews: DataFrame, stop_words: DataFrame, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the ``n`` most frequent bigrams, flagging those that repeat the same word."""
    tokenized = spread(reviews.select("review")).select(
        tokens(F.col("review")).alias("tokens")
    )
    bigrams = tokenized.select(
        F.inline(adjacent_pairs(F.col("tokens"))).alias("word1", "word2")
    )
    ranked = _rank_by_frequency(
        bigrams.withColumn("count", F.lit(1)), ["word1", "word2"], stop_words, n
    )
    return ranked.withColumn("doubled", F.col("word1") == F.col("word2"))


def count_words_and_pairs(
    reviews: DataFrame, stop_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count content words ``(word, n)`` and their bigrams ``(word1, word2, n)`` in one pass over the texts."""
    tokenized = spread(reviews.select("review")).select(
        tokens(F.col("review")).alias("word1")
    )
    # Pair each token with the next (null for the last), so word counts can be derived by summing bigram counts.
    bigrams = F.arrays_zip("word1", F.slice("word1", 2, F.size("word1")).alias("word2"))
    bigram_counts = (
        tokenized.select(F.inline(bigrams))
        .groupBy("word1", "word2")
        .agg(F.count("*").alias("n"))
    )
    bigram_counts = _filter_content_words(
        materialize(bigram_counts), "word1", stop_words
    )
    word_counts = materialize(
        bigram_counts.groupBy(F.col("word1").alias("word")).agg(F.sum("n").alias("n"))
    )
    return word_counts, _filter_content_words(bigram_counts, "word2", stop_words)


def phrases(
    word_counts: DataFrame,
    bigram_counts: DataFrame,
    min_score: float = PHRASE_SCORE_THRESHOLD,
) -> DataFrame:
    """Return ``(word1, word2, n, score)`` for bigrams significantly more or less frequent than expected by chance."""
    bigrams = bigram_counts.withColumn("total", word_counts.agg(F.sum("n")).scalar())
    for suffix in ("1", "2"):
        bigrams = lookup_join(
            bigrams, word_counts.toDF(f"word{suffix}", f"n{suffix}"), f"word{suffix}"
        )
    score = log_likelihood_ratio(
        *[F.col(name).cast("double") for name in ("n", "n1", "n2", "total")]
    )
    return bigrams.select("word1", "word2", "n", score.alias("score")).filter(
        F.col("score") > min_score
    )


def log_likelihood_ratio(
    n_bigram: Column, n_first: Column, n_second: Column, n_total: Column
) -> Column:
    """Score the association between two words from their bigram count, individual counts and the total word count.

    This is the G-test on their 2x2 contingency table (Dunning, "Accurate Methods for the Statistics of Surprise and
    Coincidence", 1993). Every cell deviates from its expected value by the same magnitude; using that deviation
    keeps the logarithms numerically stable even with trillions of words.
    """
    deviation = n_bigram * n_total - n_first * n_second
    cells = (
        (n_bigram, deviation, n_first * n_second),
        (n_first - n_bigram, -deviation, n_first * (n_total - n_second)),
        (n_second - n_bigram, -deviation, (n_total - n_first) * n_second),
        (
            n_total - n_first - n_second + n_bigram,
            deviation,
            (n_total - n_first) * (n_total - n_second),
        ),
    )
    terms = [
        F.when(count > 0, count * F.log1p(delta / margins)).otherwise(0.0)
        for count, delta, margins in cells
    ]
    return F.when((n_first == n_total) | (n_second == n_total), 0.0).otherwise(
        2 * sum(terms)
    )


def word_cloud(
    word_counts: DataFrame, phrase_counts: DataFrame, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return ``(rank, term, n, weight)`` for the top phrases and words. Word counts exclude occurrences in phrases."""
    terms = F.array(F.concat_ws(" ", "word1", "word2"), "word1", "word2")
    deltas = phrase_counts.select(
        F.inline(F.arrays_zip(terms, F.array("n", -F.col("n"), -F.col("n"))))
    )
    counts = (
        word_counts.toDF("term", "n")
        .union(deltas)
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    return _with_relative_weight(
        top_n(counts.filter(F.col("n") > 0), [F.desc("n"), "term"], n)
    )


def find_repeated_word_reviews(reviews: DataFrame) -> DataFrame:
    """Find reviews with consecutive repeated words, along with each review's most repeated word."""
    id_columns = ["review_id", "user_id", "item_id"]
    tokenized = spread(reviews.select(*id_columns, "review"), "review_id").withColumn(
        "tokens", tokens(F.col("review"))
    )
    repeat_counts = (
        tokenized.select(
            *id_columns,
            F.size("tokens").alias("n_tokens"),
            F.inline(adjacent_pairs(F.col("tokens"))),
        )
        .filter((F.col("first") == F.col("second")) & has_letter(F.col("first")))
        .groupBy(*id_columns, "n_tokens", F.col("first").alias("word"))
        .agg(F.count("*").alias("n"))
    )
    return repeat_counts.groupBy(*id_columns).agg(
        F.min_by("word", F.struct(-F.col("n"), "word")).alias("word"),
        F.sum("n").cast("int").alias("n_doublings"),
        F.max("n_tokens").alias("n_tokens"),
    )


def _rank_by_frequency(
    counts: DataFrame, columns: list[str], stop_words: DataFrame, n: int
) -> DataFrame:
    """Filter ``columns`` to content words and return the top ``n`` groups by total ``count``."""
    for column in columns:
        counts = _filter_content_words(counts, column, stop_words)
    return top_n_groups(counts, columns, F.sum("count").alias("n"), n)


def _filter_content_words(
    df: DataFrame, column: str, stop_words: DataFrame
) -> DataFrame:
    return remove_stop_words(df, column, stop_words).filter(has_letter(F.col(column)))


def _with_relative_weight(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn(
        "weight", F.col("n") / F.first("n").over(Window.orderBy("rank"))
    )
