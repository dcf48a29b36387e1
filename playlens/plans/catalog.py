"""Game catalog transforms: clean incoming data, backfill nulls from store pages, and upsert into the stored catalog."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.dates import parse_release_date
from playlens.functions.markup import unescape_all
from playlens.functions.numbers import PAGE_PRICE_DIVISOR, catalog_price
from playlens.functions.text import blank_to_null
from playlens.functions.urls import PAGE_PREFIX, item_url, title_from_url
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import keep_first
from playlens.plans import dumps, pages

ATTRIBUTES = ("title", "url", "genres", "tags", "price", "developer", "release_date")

# Absolute tolerance when comparing prices for equality.
PRICE_TOLERANCE = 1e-6


def has_any_null(columns: Iterable[str] = ATTRIBUTES) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(operator.or_, (F.col(name).isNull() for name in columns))


def select_raw_games(parsed: DataFrame) -> DataFrame:
    """Select the raw catalog fields from the game records in a parsed dump, including records without an id."""
    game_lines = parsed.filter(
        F.col("rejected").isNull() | (F.col("rejected") == dumps.NO_ID)
    )
    return game_lines.select(
        "line_no", *[f"record.{name}" for name in ("id", *ATTRIBUTES)]
    )


def select_first_listings(parsed: DataFrame) -> DataFrame:
    """Deduplicate by game id, keeping the first line, and flag listings that need a store page as ``incomplete``.

    Null titles are derived from the URL before blanks are converted to null, so blank titles are left
    to be backfilled from the store page.
    """
    listings = parsed.filter(F.col("rejected").isNull()).select(
        F.col("game_id").alias("id"),
        "line_no",
        *[f"record.{name}" for name in ATTRIBUTES],
    )
    text_columns = {
        name: F.col(name) for name in ("url", "price", "developer", "release_date")
    }
    text_columns["title"] = F.coalesce("title", title_from_url(F.col("url")))
    return (
        keep_first(listings, ["id"], ["line_no"])
        .withColumns(
            {
                name: blank_to_null(column, max_spaces=2)
                for name, column in text_columns.items()
            }
        )
        .withColumn("incomplete", has_any_null())
    )


def clean_games(
    parsed: DataFrame,
    store_pages: DataFrame,
    price_divisor: float = PAGE_PRICE_DIVISOR,
    extra_date_forms: Sequence[str] = (),
) -> DataFrame:
    """Return one typed row per game in the dump. Only incomplete listings are backfilled from store pages."""
    listings = _with_parsed_page(
        select_first_listings(parsed), store_pages, price_divisor
    )
    use_page_date = F.col("incomplete") & F.col("release_date").startswith("Soon")
    date_text = F.when(use_page_date, F.col("page.release_date")).otherwise(
        F.coalesce("release_date", "page.release_date")
    )
    page_price = F.when(F.col("price").isNull(), F.col("page.price"))
    return listings.select(
        "id",
        blank_to_null(F.coalesce("title", "page.title")).alias("title"),
        "url",
        unescape_all(F.coalesce("genres", "page.genres")).alias("genres"),
        unescape_all(F.coalesce("tags", "page.tags")).alias("tags"),
        F.coalesce(page_price, catalog_price(F.col("price"))).alias("price"),
        blank_to_null(F.coalesce("developer", "page.developer")).alias("developer"),
        date_text.alias("release_date"),
    ).withColumn(
        "release_date", parse_release_date(F.col("release_date"), extra_date_forms)
    )


def summarize_price_parsing(parsed: DataFrame) -> DataFrame:
    """Return each distinct raw price string in a dump with its parsed value and line count."""
    value_counts = _count_field_values(parsed, "price", "price_text")
    return value_counts.select(
        "price_text", catalog_price(F.col("price_text")).alias("price"), "n_lines"
    )


def summarize_date_parsing(
    parsed: DataFrame, extra_date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct raw release date string in a dump with its parsed date and line count."""
    date = parse_release_date(F.col("date_text"), extra_date_forms)
    return _count_field_values(parsed, "release_date", "date_text").select(
        "date_text", date.alias("release_date"), "n_lines"
    )


def backfill_catalog(
    games: DataFrame, store_pages: DataFrame, price_divisor: float = PAGE_PRICE_DIVISOR
) -> DataFrame:
    """Backfill nulls in a stored catalog from store pages; ``filled`` lists the backfilled columns."""
    page_values = {
        "developer": blank_to_null(F.col("page.developer")),
        "genres": F.col("page.genres"),
        "price": F.col("page.price"),
        "release_date": parse_release_date(F.col("page.release_date")),
        "tags": F.col("page.tags"),
        "title": blank_to_null(F.col("page.title")),
    }
    typed_page = F.struct(*[value.alias(name) for name, value in page_values.items()])
    filled_names = [
        F.when(F.col(name).isNull() & F.col(f"page.{name}").isNotNull(), name)
        for name in page_values
    ]
    output_columns = [
        F.coalesce(name, f"page.{name}").alias(name) if name in page_values else name
        for name in ATTRIBUTES
    ]
    games_with_pages = _with_parsed_page(games, store_pages, price_divisor).withColumn(
        "page", typed_page
    )
    return games_with_pages.select(
        "id", *output_columns, F.array_compact(F.array(*filled_names)).alias("filled")
    )


def merge_catalogs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by id, replacing whole rows. ``action`` records the change type."""
    old, new = F.col("old"), F.col("new")
    equality_checks = {name: old[name].eqNullSafe(new[name]) for name in ATTRIBUTES}
    equality_checks["price"] |= F.abs(old["price"] - new["price"]) <= PRICE_TOLERANCE
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(reduce(operator.and_, equality_checks.values()), "unchanged")
        .otherwise("updated")
    )
    row = F.struct(*ATTRIBUTES)
    joined = existing.select("id", row.alias("old")).join(
        incoming.select("id", row.alias("new")), "id", "full"
    )
    return joined.withColumn("row", F.coalesce(new, old)).select(
        "id", "row.*", action.alias("action")
    )


def find_orphan_games(
    reviews: DataFrame, games: DataFrame, page_prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Return ``(item_id, n_reviews, url)`` for reviewed games that are missing from the catalog."""
    review_counts = (
        reviews.dropna(subset="item_id")
        .groupBy("item_id")
        .agg(F.count("*").alias("n_reviews"))
    )
    orphans = review_counts.join(
        games.select(F.col("id").alias("item_id")), "item_id", "left_anti"
    )
    return orphans.withColumn("url", item_url(F.col("item_id"), page_prefix))


def get_orphan_page_status(
    reviews: DataFrame,
    games: DataFrame,
    store_pages: DataFrame,
    page_prefix: str = PAGE_PREFIX,
) -> DataFrame:
    """Return orphan games with ``has_page`` indicating whether their store page was fetched successfully."""
    fetched_urls = (
        pages.filter_successful_fetches(store_pages)
        .select("url", F.lit(True).alias("has_page"))
        .distinct()
    )
    orphans = (
        find_orphan_games(reviews, games, page_prefix)
        .join(fetched_urls, "url", "left")
        .fillna({"has_page": False})
    )
    return orphans.select("item_id", "n_reviews", "url", "has_page")


def get_required_pages(
    games: DataFrame, reviews: DataFrame, page_prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Return ``(url, reason)`` for the store pages of orphan games and catalog games with null attributes."""
    incomplete_urls = (
        games.filter(has_any_null())
        .select("url", F.lit(False).alias("orphan"))
        .dropna()
    )
    orphan_urls = find_orphan_games(reviews, games, page_prefix).select(
        "url", F.lit(True).alias("orphan")
    )
    reason = F.when(F.bool_or("orphan"), "orphan").otherwise("incomplete")
    return (
        incomplete_urls.unionByName(orphan_urls)
        .groupBy("url")
        .agg(reason.alias("reason"))
    )


def _with_parsed_page(
    games: DataFrame, store_pages: DataFrame, price_divisor: float
) -> DataFrame:
    """Add the ``page`` struct column. Pages are parsed only for games with a null attribute."""
    attributes = pages.page_attributes(
        store_pages, games.filter(has_any_null()), price_divisor
    )
    return lookup_join(
        games,
        attributes.select("url", F.struct(*ATTRIBUTES).alias("page")),
        "url",
        "left",
    )


def _count_field_values(parsed: DataFrame, field: str, output_column: str) -> DataFrame:
    raw_values = (
        select_raw_games(parsed).select(F.col(field).alias(output_column)).dropna()
    )
    return raw_values.groupBy(output_column).agg(F.count("*").alias("n_lines"))
