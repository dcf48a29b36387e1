"""Build store page URLs and extract game IDs and titles from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A game's store page URL is this prefix followed by its ID.
PAGE_PREFIX = "https://store.example/app/"


def item_url(item_id: Column, prefix: str = PAGE_PREFIX) -> Column:
    """Build a game's store page URL from its ID."""
    return F.concat(F.lit(prefix), item_id.cast("string"))


def id_from_url(url: Column) -> Column:
    """Extract the first sequence of digits in ``url`` as a string."""
    return F.regexp_substr(url, F.lit("[0-9]+"))


def title_from_url(url: Column) -> Column:
    """Extract the title from the second-to-last segment of ``.../app/10/Iron_Vale/``, replacing ``_`` with spaces."""
    slug = F.try_element_at(F.split(url, "/"), F.lit(-2))
    return F.regexp_replace(slug, "[_ ]{1,2}", " ")
