"""Parsers for the store's date formats. Unrecognized text and invalid dates return null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.functions.text import strip

# The store omits the year from reviews posted in the year of the dump.
DUMP_YEAR = 2016

# Maps each release date format to a regex that matches it exactly. Checking the regex first rejects input
# that Spark would otherwise accept, such as signed years, and avoids a failed parse per format for most rows.
RELEASE_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy-MM-dd HH:mm:ss": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "MMMM d, yyyy": r"[a-z]{4,} \d\d?, \d{4}",
    "MMM d, yyyy": r"[a-z]{3} \d\d?, \d{4}",
    "d MMM, yyyy": r"\d\d? [a-z]{3}, \d{4}",
    "d MMM yyyy": r"\d\d? [a-z]{3} \d{4}",
    "d MMMM yyyy": r"\d\d? [a-z]{4,} \d{4}",
    "MMM yyyy": r"[a-z]{3} \d{4}",
    "MMMM yyyy": r"[a-z]{4,} \d{4}",
    "yyyy": r"\d{4}",
}


def parse_posted(text: Column, dump_year: int = DUMP_YEAR) -> Column:
    """The date of ``Posted March 4, 2013.``, or of ``Posted March 4.`` in the year of the dump."""
    date_str = F.regexp_extract(
        text, r"\APosted ([A-Z][a-z]+ \d\d?(, (?!0000)\d{4})?)\.\z", 1
    )
    # Append the year before parsing; otherwise February 29 would be rejected as invalid.
    with_year = F.when(date_str.contains(","), date_str).when(
        date_str != "", F.concat(date_str, F.lit(f", {dump_year}"))
    )
    return F.try_to_date(with_year, "MMMM d, yyyy")


def parse_release_date(text: Column, extra_forms: Sequence[str] = ()) -> Column:
    """Parse a date using ``RELEASE_DATE_FORMATS``, falling back to the Spark datetime patterns in ``extra_forms``."""
    text = strip(text)
    candidates = [
        F.when(
            text.rlike(rf"(?i)\A(?!.*0000){regex}\z"), F.try_to_date(text, date_format)
        )
        for date_format, regex in RELEASE_DATE_FORMATS.items()
    ]
    return F.coalesce(
        *candidates, *[F.try_to_date(text, date_format) for date_format in extra_forms]
    )
