"""Jobs that profile and validate raw dumps and ingest them into clean datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.concurrency import map_concurrently
from playlens.functions.dates import DUMP_YEAR
from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.operators.joins import union_all
from playlens.operators.sizing import spread
from playlens.plans import catalog, dumps, libraries, reviews
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables


class DumpSpec(NamedTuple):
    """Parsing and validation functions for a dump."""

    parse: Callable[[DataFrame], DataFrame]
    issues: Callable[[DataFrame], DataFrame]


class DatasetSpec(NamedTuple):
    """A dataset's source dump and cleaning function.

    ``clean`` takes the parsed ``dump``, plus the store pages and their price divisor if ``reads_pages`` is set.
    """

    dump: str
    clean: Callable[..., DataFrame]
    reads_pages: bool = False

    def fingerprint(self, data: Tables, price_divisor: float) -> str:
        if self.reads_pages:
            return f"{data.fingerprint(self.dump, 'store_pages')} {price_divisor}"
        return data.fingerprint(self.dump)

    def build(self, parsed: DataFrame, data: Tables, price_divisor: float) -> DataFrame:
        return (
            self.clean(parsed, data.read("store_pages"), price_divisor)
            if self.reads_pages
            else self.clean(parsed)
        )


DUMPS = {
    "review_dump": DumpSpec(dumps.parse_review_dump, dumps.review_issues),
    "library_dump": DumpSpec(dumps.parse_library_dump, dumps.library_issues),
    "game_dump": DumpSpec(dumps.parse_game_dump, dumps.game_issues),
}

DATASETS = {
    "reviews": DatasetSpec("review_dump", reviews.clean_reviews),
    "user_items": DatasetSpec("library_dump", libraries.clean_user_items),
    "games": DatasetSpec("game_dump", catalog.clean_games, reads_pages=True),
}


def load_dump(data: Tables, out: Tables, name: str) -> DataFrame:
    """Parse and materialize a dump, write its invalid lines to ``quarantine/<name>``, and return the parsed dump."""
    parsed = data.read_dump(
        name, lambda lines: dumps.materialize_parsed_dump(DUMPS[name].parse(lines))
    )
    out.write(f"quarantine/{name}", dumps.get_invalid_lines(parsed))
    return parsed


def flatten_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the review dump to one raw row per review, for inspection before cleaning."""
    return reviews.flatten_reviews(
        dumps.parse_review_dump(spread(Tables(spark, data_dir).read("review_dump")))
    )


def scan_game_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw catalog dump without junk lines or unused fields."""
    return catalog.select_raw_games(_read_parsed_games(spark, data_dir))


def recover_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's first listing in the dump, recovering a missing id or title from its URL."""
    return catalog.select_first_listings(_read_parsed_games(spark, data_dir))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string in the catalog dump with its parsed value."""
    return catalog.summarize_price_parsing(_read_parsed_games(spark, data_dir))


def parse_release_dates(
    spark: SparkSession, data_dir: str, *, extra_forms: Sequence[str] = ()
) -> DataFrame:
    """Parse each distinct release date string in the catalog dump; null indicates a format not yet supported."""
    return catalog.summarize_date_parsing(
        _read_parsed_games(spark, data_dir), extra_forms
    )


def validate_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every line that cleaning would reject or damage, and copy those lines to ``quarantine/validation``."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    raw_dumps = {name: data.read(name) for name in DUMPS}

    def union_dumps(get_df: Callable[[str], DataFrame]) -> DataFrame:
        return union_all(
            get_df(name).select(F.lit(name).alias("dump"), "*") for name in DUMPS
        )

    issues = out.write(
        "dump_issues",
        union_dumps(
            lambda name: DUMPS[name].issues(DUMPS[name].parse(raw_dumps[name]))
        ),
    )
    issues_by_line = issues.groupBy("dump", "line_no").agg(
        F.sort_array(F.collect_list("issue")).alias("issues")
    )
    out.write(
        "quarantine/validation",
        union_dumps(raw_dumps.get).join(issues_by_line, ["dump", "line_no"]),
    )
    return issues


def clean_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dump_year: int = DUMP_YEAR,
) -> DataFrame:
    """Flatten the review dump, parse its dates, deduplicate it, and write the result to ``reviews.csv``."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    cleaned = reviews.clean_reviews(load_dump(data, out, "review_dump"), dump_year)
    out.write_csv("reviews", cleaned)
    return cleaned


def clean_user_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the library dump to one row per user and owned game, and write the result to ``user_items.csv``."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    cleaned = libraries.clean_user_items(load_dump(data, out, "library_dump"))
    out.write_csv("user_items", cleaned)
    return cleaned


def clean_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pages_dir: str | None = None,
    price_divisor: float = PAGE_PRICE_DIVISOR,
    extra_date_forms: Sequence[str] = (),
) -> DataFrame:
    """Convert the catalog dump to one typed row per game, and write the result to ``games.csv``.

    Missing values are filled from the store pages in ``pages_dir``, which defaults to ``data_dir``.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    store_pages = Tables(spark, pages_dir or data_dir).read("store_pages")
    with short_lived() as retain:
        parsed = load_dump(data, out, "game_dump")
        cleaned = retain(
            catalog.clean_games(parsed, store_pages, price_divisor, extra_date_forms)
        )
    out.write_csv("games", cleaned)
    return cleaned


@short_lived()
def ingest_all_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Clean all three dumps into versioned CSV datasets and return line and row counts for reconciliation.

    Each dataset is published atomically. A rerun with the same inputs skips completed datasets.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    # Compute fingerprints up front so a missing dump fails the job before anything is written.
    fingerprints = {
        name: spec.fingerprint(data, price_divisor) for name, spec in DATASETS.items()
    }

    def ingest_dataset(name: str) -> DataFrame:
        spec = DATASETS[name]
        table = out.versioned(name, "csv")
        if not table.is_built_from(fingerprints[name]):
            parsed = load_dump(data, out, spec.dump)
            counts = dumps.count_lines(parsed).first().asDict()
            table.replace(
                spec.build(parsed, data, price_divisor),
                inputs=fingerprints[name],
                counts=counts,
            )
        count_columns = [
            F.lit(count).cast("bigint").alias(column)
            for column, count in table.notes()["counts"].items()
        ]
        return table.read().agg(
            F.lit(name).alias("dataset"),
            *count_columns,
            F.count("*").alias("rows_written"),
        )

    return union_all(map_concurrently(spark, ingest_dataset, DATASETS))


def _read_parsed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_game_dump(spread(Tables(spark, data_dir).read("game_dump")))
