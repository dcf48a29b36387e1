"""Parsers for IDs and prices. Non-numeric text never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.functions.text import WHITESPACE_CHARS, strip

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exchange rate: units of store page currency per unit of catalog currency.
PAGE_PRICE_DIVISOR = 100


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a bigint, or return null unless it is all digits and fits in 64 bits."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this rejects ``NaN``, ``inf`` and ``5d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite: false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(number), number)


def catalog_price(text: Column) -> Column:
    """A number keeps its value, ``Starting at $9.99`` gives its first amount, and all else, null too, is 0."""
    first_amount = F.regexp_extract(text, r"[0-9]+(\.[0-9]{2})?", 0).try_cast("double")
    return F.coalesce(
        parse_decimal(strip(text)),
        F.when(text.startswith("Starting "), first_amount),
        F.lit(0.0),
    )


def page_price(
    text: Column, otherwise: float | None = None, divisor: float = PAGE_PRICE_DIVISOR
) -> Column:
    """The catalog price behind a price tag such as ``ARS$ 1.299,00``.

    The amount is the second word. Without one the price is null; if it is no number, ``otherwise``.
    """
    amount_str = F.regexp_extract(
        text,
        rf"\A[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++[{WHITESPACE_CHARS}]++([^{WHITESPACE_CHARS}]+)",
        1,
    )
    amount = parse_decimal(F.translate(amount_str, ",.", "."))
    return F.when(amount_str != "", F.coalesce(amount / divisor, F.lit(otherwise)))


def sample_skewness(number: Column) -> Column:
    """Compute a group's bias-adjusted skewness: null for fewer than three values, and 0 if all are equal."""
    n = F.count(number).cast("double")
    return F.when(
        n >= 3,
        F.coalesce(F.skewness(number), F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2),
    )
