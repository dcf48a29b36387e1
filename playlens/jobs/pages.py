"""Store page jobs: extract attributes, backfill the catalog and list the pages still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.urls import PAGE_PREFIX
from playlens.plans import catalog, pages
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, release date, developer, tags and genres from each URL's current store page."""
    attributes = pages.page_attributes(Tables(spark, data_dir).read("store_pages"))
    return attributes.select(
        "url", "fetch_id", "title", "release_date", "developer", "tags", "genres"
    )


def extract_page_prices(
    spark: SparkSession, data_dir: str, *, price_divisor: float = PAGE_PRICE_DIVISOR
) -> DataFrame:
    """Extract the undiscounted price from each URL's current store page."""
    attributes = pages.page_attributes(
        Tables(spark, data_dir).read("store_pages"), price_divisor=price_divisor
    )
    return attributes.select("url", "fetch_id", "discounted", "price")


def incomplete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog games with a null in any column."""
    return Tables(spark, data_dir).read("games").filter(catalog.has_any_null())


@short_lived()
def backfill_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Backfill catalog nulls from store pages, preserving existing values, and write ``backfilled_games``."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    return out.write(
        "backfilled_games",
        catalog.backfill_catalog(
            data.read("games"), data.read("store_pages"), price_divisor
        ),
    )


def orphan_items(
    spark: SparkSession, data_dir: str, *, page_prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Return the reviewed games missing from the catalog, with each one's store page URL and availability."""
    data = Tables(spark, data_dir)
    return catalog.get_orphan_page_status(
        data.read("reviews"), data.read("games"), data.read("store_pages"), page_prefix
    )


def page_fetch_worklist(
    spark: SparkSession, data_dir: str, *, page_prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Return the pages that a crawler should fetch next, for incomplete and uncatalogued games."""
    data = Tables(spark, data_dir)
    required_pages = catalog.get_required_pages(
        data.read("games"), data.read("reviews"), page_prefix
    )
    return pages.find_unfetched_pages(required_pages, data.read("store_pages"))
