"""Unicode-aware text trimming, cleaning, case conversion and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode character classes for Java regexes, where \w and \s match only ASCII.
WORD_CHARS = r"\p{L}\p{N}_"
WHITESPACE_CHARS = r"\s\p{Z}\x1c-\x1f\x85"
CASED_CHARS = r"\p{Lu}\p{Ll}\p{Lt}"

TOKEN_PATTERN = rf"[{WORD_CHARS}']+"

# Sentinel for a review with no usable text. It is labelled neutral without running a model.
EMPTY_REVIEW = "1"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A[{WHITESPACE_CHARS}]++|(?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]++\z",
        "",
    )


def lookup_key(text: Column) -> Column:
    """Normalize a user-entered name for comparison by trimming and lowercasing it."""
    return F.lower(strip(text))


def blank_to_null(text: Column, max_spaces: int = 0) -> Column:
    """Replace ``text`` with null if it is empty or consists of at most ``max_spaces`` spaces."""
    return F.when(~text.isin([" " * count for count in range(max_spaces + 1)]), text)


def clean_review_text(text: Column) -> Column:
    """Keep only words, whitespace and emoticon punctuation. Return ``EMPTY_REVIEW`` if the result is blank or null."""
    cleaned = F.regexp_replace(text, rf"[^{WORD_CHARS}{WHITESPACE_CHARS}':()]+", "")
    return F.when(text.rlike(rf"[{WORD_CHARS}':()]"), cleaned).otherwise(EMPTY_REVIEW)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``garden's RPG-2x`` gives ``Garden'S Rpg-2X``."""
    parts = F.regexp_extract_all(text, F.lit(f"[{CASED_CHARS}]+|[^{CASED_CHARS}]+"), 0)
    capitalized = F.transform(
        parts,
        lambda part: F.when(part.rlike(f"^[{CASED_CHARS}]"), F.initcap(part)).otherwise(
            part
        ),
    )
    return F.array_join(capitalized, "")


def extract_raw_tokens(text: Column) -> Column:
    """Extract sequences of letters, numbers, underscores and apostrophes, preserving case."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def extract_token_separators(text: Column) -> Column:
    """Extract the separators before, between and after the tokens: n + 1 elements for n tokens."""
    return F.split(text, TOKEN_PATTERN)


def tokens(text: Column) -> Column:
    """Return the lowercase tokens of ``text``, or an empty array if it is null."""
    return F.transform(
        extract_raw_tokens(F.coalesce(text, F.lit(""))), lambda token: F.lower(token)
    )


def has_letter(text: Column) -> Column:
    """Return whether ``text`` contains a Unicode letter."""
    return text.rlike(r"\p{L}")


def index_terms(text: Column) -> Column:
    """Lowercase a document and extract its words of two or more characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARS}]{{2,}}"), 0)


def hash_columns(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns to avoid shuffling long values. Null differs from any string."""
    fields = [
        (F.col(column) if isinstance(column, str) else column).alias(str(i))
        for i, column in enumerate(columns)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
