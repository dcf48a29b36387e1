"""Codes, display names and labelling functions for the three sentiment classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = CODES = (0, 1, 2)

# Display names and score columns, indexed by class code.
CLASS_NAMES = ("Negative", "Neutral", "Positive")
SCORE_COLUMNS = ("neg", "neu", "pos")


def is_labelled(code: Column) -> Column:
    """Return whether ``code`` is a valid sentiment class."""
    return code.isin(*CODES)


def sentiment_name(code: Column) -> Column:
    """Return the display name for a class code, or null if the code is unknown."""
    return F.get(F.lit(list(CLASS_NAMES)), code)


def label_from_scores(neg: Column, neu: Column, pos: Column) -> Column:
    """Return the top-scoring class at nine decimal places. Ties go to the lower code; null scores are neutral."""
    neg, neu, pos = (F.round(score, 9) for score in (neg, neu, pos))
    return (
        F.when((neg >= neu) & (neg >= pos), NEGATIVE)
        .when(pos > neu, POSITIVE)
        .otherwise(NEUTRAL)
    )
