"""Extract game attributes from fetched store pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.markup import Selector, select_elements
from playlens.functions.numbers import PAGE_PRICE_DIVISOR, page_price
from playlens.functions.text import strip
from playlens.operators import prefilter
from playlens.operators.ranking import keep_last
from playlens.operators.sizing import spread

HTTP_OK = 200
FETCH_ORDER = ("fetched_at", "fetch_id")

# HTML selector for each store page attribute.
SELECTORS = {
    "title": Selector("div", "id", "appHubAppName"),
    "release_date": Selector("div", "class", "date", among=True),
    "developers": Selector("div", "id", "developers_list"),
    "tags": Selector("div", "class", "glance_tags popular_tags"),
    "genres": Selector("span", "data-panel", '{"flow-children":"row"}'),
    "price_before_discount": Selector(
        "div", "class", "discount_original_price", among=True
    ),
    "purchase": Selector("div", "class", "game_purchase_action_bg", among=True),
}

# On the store's front page, the genres selector matches these price links instead of genres.
PRICE_BAND_LINKS = ("\nUnder ARS$ 140\n", "\nUnder ARS$ 70\n")


def filter_successful_fetches(store_pages: DataFrame) -> DataFrame:
    """Return the fetches with HTTP status 200."""
    return store_pages.filter(F.col("status") == HTTP_OK)


def get_latest_pages(
    store_pages: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return the latest successful fetch per URL, optionally limited to the URLs in ``wanted``.

    With ``wanted``, fetches are selected without reading the HTML column, and unselected HTML is not shuffled.
    """
    fetches = filter_successful_fetches(store_pages).drop("status")
    if wanted is None:
        return keep_last(fetches, ["url"], FETCH_ORDER)
    latest = keep_last(fetches.drop("html"), ["url"], FETCH_ORDER).join(
        wanted.select("url").distinct(), "url"
    )
    return prefilter.inner_join(fetches, latest.select("fetch_id"), ["fetch_id"])


def page_attributes(
    store_pages: DataFrame,
    wanted: DataFrame | None = None,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Parse each URL's latest page into one row of attributes, with null for missing attributes.

    Parsing is expensive, so it runs last: older fetches and URLs outside ``wanted`` are never parsed.
    """
    pages = get_latest_pages(store_pages, wanted)
    parsed = spread(pages).select(
        "url", *FETCH_ORDER, select_elements(F.col("html"), SELECTORS).alias("page")
    )

    genres = F.col("page.genres.links")
    is_discounted = F.col("page.price_before_discount").isNotNull()
    full_price = page_price(
        F.col("page.price_before_discount.text"), divisor=price_divisor
    )
    purchase_price = page_price(
        F.col("page.purchase.text"), otherwise=0.0, divisor=price_divisor
    )
    return parsed.select(
        "url",
        *FETCH_ORDER,
        F.col("page.title.text").alias("title"),
        F.col("page.release_date.text").alias("release_date"),
        F.get("page.developers.links", 0).alias("developer"),
        F.transform("page.tags.links", strip).alias("tags"),
        F.when(~F.get(genres, 0).isin(*PRICE_BAND_LINKS), genres).alias("genres"),
        is_discounted.alias("discounted"),
        F.when(is_discounted, full_price).otherwise(purchase_price).alias("price"),
    )


def find_unfetched_pages(wanted: DataFrame, store_pages: DataFrame) -> DataFrame:
    """Return the ``wanted`` rows (one per URL) with no successful fetch, adding ``attempts`` and ``last_status``."""
    history = store_pages.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max_by("status", F.struct(*FETCH_ORDER)).alias("last_status"),
        F.count_if(F.col("status") == HTTP_OK).alias("successes"),
    )
    with_history = wanted.join(history, "url", "left").fillna(
        0, ["attempts", "successes"]
    )
    return with_history.filter(F.col("successes") == 0).drop("successes")
