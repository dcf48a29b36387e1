"""Keep the playtime fact table, partitioned by genre and release year, in sync with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.jobs.ingest import load_dump
from playlens.plans import catalog, playtime
from playlens.sources.partitioned import PartitionedTable
from playlens.sources.scratch import materialize, short_lived
from playlens.sources.tables import Tables

PLAYTIME_FACTS = PartitionedTable(
    "playtime_facts",
    "user_id string, id bigint, genre string, year int, playtime bigint",
    by=playtime.PARTITION_COLUMNS,
    totals=["playtime"],
)

# Published with the fact table: the catalog snapshot it was built from and the last delivery's change report.
_CATALOG = "playtime_catalog"
_REPORT = "playtime_changes"


@short_lived()
def restate_genre_playtime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Apply a catalog delivery to the playtime fact table and report the changes per genre and release year.

    Only partitions that gain or lose an owned game are rewritten. They are published atomically, so an interrupted
    run leaves the old facts intact. Rerunning an applied delivery returns the existing report. A full load runs
    first if ``out_dir`` has no fact table, or if the libraries have changed since it was built.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    user_items = data.read("user_items")
    libraries_fingerprint = data.fingerprint("user_items")
    if out.release.notes.get(PLAYTIME_FACTS.name) != libraries_fingerprint:
        with out.publishing() as draft:
            games = (
                out.read(_CATALOG)
                if out.has(_CATALOG)
                else draft.replace(_CATALOG, lambda: data.read("games"))
            )
            PLAYTIME_FACTS.write(draft, playtime.genre_playtime(user_items, games))
            draft.notes[PLAYTIME_FACTS.name] = libraries_fingerprint

    delivery_fingerprint = f"{data.fingerprint('game_dump', 'store_pages')} {price_divisor} {libraries_fingerprint}"
    if out.release.is_built_from(delivery_fingerprint, _REPORT):
        return out.read(_REPORT)
    old_games = out.read(_CATALOG)
    old_partitions = out.read(PLAYTIME_FACTS.listing)

    def merge_games() -> DataFrame:
        incoming_games = catalog.clean_games(
            load_dump(data, out, "game_dump"), data.read("store_pages"), price_divisor
        )
        return catalog.merge_catalogs(old_games, incoming_games).drop("action")

    with out.publishing(delivery_fingerprint) as draft:
        games = draft.replace(_CATALOG, merge_games)
        changed_partitions = materialize(
            playtime.find_changed_partitions(user_items, old_games, games)
        )
        partitions = PLAYTIME_FACTS.write(
            draft,
            playtime.build_partition_facts(user_items, games, changed_partitions),
            replaced=changed_partitions,
        )
        draft.replace(
            _REPORT,
            lambda: playtime.summarize_partition_changes(
                old_partitions, partitions, changed_partitions
            ),
        )
    return out.read(_REPORT)


def read_playtime_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Read the fact table written by ``restate_genre_playtime``, optionally pruning partitions by genre or year."""
    df = PLAYTIME_FACTS.read(Tables(spark, data_dir).release)
    if genre is not None:
        df = df.filter(F.col("genre") == str(genre))
    return df if year is None else df.filter(F.col("year") == year)
