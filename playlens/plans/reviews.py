"""Clean and deduplicate reviews from a parsed dump, and find new reviews for incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.dates import DUMP_YEAR, parse_posted
from playlens.functions.numbers import parse_id
from playlens.functions.text import clean_review_text, hash_columns
from playlens.operators.joins import lookup_join
from playlens.operators.numbering import number_rows
from playlens.operators.ranking import keep_first
from playlens.plans import dumps

# Reviews with the same raw values in these columns are duplicates; the first in dump order is kept.
DEDUP_KEY = ("user_id", "item_id", "review")
DUMP_ORDER = ("line_no", "position")

CLEAN_COLUMNS = (*DUMP_ORDER, "user_id", "posted", "item_id", "recommend", "review")


def flatten_reviews(parsed: DataFrame) -> DataFrame:
    """Flatten a parsed dump to one raw row per review."""
    return dumps.flatten(parsed, "reviews")


def deduplicate_reviews(parsed: DataFrame) -> DataFrame:
    """Keep the first occurrence of each review, leaving its raw values unchanged."""
    return keep_first(
        flatten_reviews(parsed).select(*CLEAN_COLUMNS), DEDUP_KEY, DUMP_ORDER
    )


def cast_review_columns(
    raw_reviews: DataFrame, dump_year: int = DUMP_YEAR
) -> DataFrame:
    """Parse ``posted`` as a date and ``item_id`` as a number. Invalid values become null."""
    return raw_reviews.withColumns(
        {
            "posted": parse_posted(F.col("posted"), dump_year),
            "item_id": parse_id(F.col("item_id")),
        }
    )


def clean_review_values(
    raw_reviews: DataFrame, dump_year: int = DUMP_YEAR
) -> DataFrame:
    """Cast the raw columns and clean the review text for sentiment analysis."""
    return cast_review_columns(raw_reviews, dump_year).withColumn(
        "review", clean_review_text(F.col("review"))
    )


def clean_reviews(parsed: DataFrame, dump_year: int = DUMP_YEAR) -> DataFrame:
    """Flatten, deduplicate and clean reviews. Deduplication uses raw text, so ``good!`` and ``good?`` are both kept."""
    return clean_review_values(deduplicate_reviews(parsed), dump_year)


def with_review_ids(reviews: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive ``review_id`` values in dump order, starting at ``after + 1``."""
    return number_rows(reviews, DUMP_ORDER, "review_id").withColumn(
        "review_id", F.col("review_id") + after
    )


def find_new_reviews(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming reviews not in ``existing``, with their raw text and ids above the current maximum."""
    key_hash = hash_columns(*DEDUP_KEY).alias("identity")
    candidates = cast_review_columns(deduplicate_reviews(parsed)).select("*", key_hash)
    new_reviews = lookup_join(
        candidates, existing.select(key_hash).distinct(), "identity", "left_anti"
    ).drop("identity")
    max_id = existing.agg(F.max("review_id")).first()[0]
    return with_review_ids(new_reviews, after=max_id or 0)
