"""Incremental loads that merge new dumps into stored tables.

The tables in ``out_dir`` are versioned, so an interrupted load changes nothing and is safe to rerun. The first load
initializes a table from the table of the same name in ``data_dir``; later loads build on its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.jobs.ingest import load_dump
from playlens.plans import catalog, libraries, reviews, yearly
from playlens.sources.scratch import materialize, short_lived
from playlens.sources.tables import Tables
from playlens.sources.versioned import VersionedTable


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Upsert the catalog dump into ``games`` by id, and return the catalog with each game's merge action."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    table = _get_target_table(data, out, "games")
    with short_lived() as keep:
        incoming_games = catalog.clean_games(
            load_dump(data, out, "game_dump"), data.read("store_pages"), price_divisor
        )
        merged = keep(catalog.merge_catalogs(table.read(), incoming_games))
    table.replace(merged.drop("action"))
    return merged


@short_lived()
def replace_user_libraries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``user_items`` rows of each user in the dump with their latest library, and return the table."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    table = _get_target_table(data, out, "user_items")
    return table.replace(
        libraries.replace_libraries(table.read(), load_dump(data, out, "library_dump"))
    )


def append_new_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the dump's new reviews to ``reviews`` with a null sentiment label, and return the appended reviews."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    table = _get_target_table(data, out, "reviews")
    existing_reviews = table.read()
    new_reviews = reviews.find_new_reviews(
        load_dump(data, out, "review_dump"), existing_reviews
    )
    load_columns = {
        "sentiment_analysis": F.lit(None).cast("int"),
        "loaded_at": F.localtimestamp(),
    }
    table.append(new_reviews.withColumns(load_columns).select(existing_reviews.columns))
    return new_reviews.select(
        "line_no",
        "position",
        "review_id",
        "user_id",
        "posted",
        "item_id",
        "recommend",
        "review",
    )


@short_lived()
def refresh_sentiment_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each yearly load of reviews into ``sentiment_counts``, and return the changes per load.

    A load contains the reviews ingested in one year; late-arriving reviews update earlier posting years. Each merge
    records its latest ``loaded_at`` as a watermark, and only reviews after it are read, so a load can grow between
    runs. If the row count shows that other reviews were added or deleted, all counts are recomputed. The totals are
    written to ``sentiment_by_year``.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    table = out.versioned("sentiment_counts")
    all_reviews = data.read("reviews")
    ledger, n_merged = None, 0
    if watermark := table.notes().get("last_arrival"):
        pending = materialize(
            yearly.count_reviews_by_load(
                all_reviews.filter(
                    F.col("loaded_at") > F.to_timestamp_ntz(F.lit(watermark))
                )
            )
        )
        if (
            table.notes()["n_rows"] + (pending.agg(F.sum("n_rows")).first()[0] or 0)
            == all_reviews.count()
        ):
            ledger = table.read()
            n_merged = table.notes()["n_rows"]
    if ledger is None:
        pending = materialize(yearly.count_reviews_by_load(all_reviews))

    loads = (
        pending.groupBy("load_year")
        .agg(F.sum("n_rows"), F.max("last_arrival"))
        .orderBy("load_year")
    )
    for load_year, n_rows, last_arrival in loads.collect():
        n_merged += n_rows
        merged = yearly.merge_into_ledger(
            pending.filter(F.col("load_year") == load_year), ledger
        )
        ledger = table.replace(merged, n_rows=n_merged, last_arrival=last_arrival)
    if ledger is None:
        ledger = table.replace(yearly.merge_into_ledger(pending, None))
    out.versioned("sentiment_by_year").replace(yearly.get_ledger_totals(ledger))
    return ledger


def _get_target_table(data: Tables, out: Tables, name: str) -> VersionedTable:
    table = out.versioned(name)
    if not table.exists():
        table.replace(data.read(name))
    return table
