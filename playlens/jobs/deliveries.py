"""Incrementally update the stored datasets and answer tables from a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.concurrency import map_concurrently
from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.text import clean_review_text
from playlens.functions.urls import PAGE_PREFIX
from playlens.jobs import inputs
from playlens.jobs.answers import stage_answers
from playlens.jobs.ingest import DATASETS, DUMPS, load_dump
from playlens.plans import answers, catalog, interactions, libraries, reviews, sentiment
from playlens.plans.answers import ANSWER_SPECS
from playlens.sources.releases import DraftRelease
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables

# Snapshot of the game metadata used by the interactions table, published in the same release.
_DESCRIPTIONS_TABLE = "interaction_games"

# Release metadata key for the fingerprint of the inputs last applied to each table.
_APPLIED_INPUTS = "applied_inputs"


@short_lived()
def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_path: str | None = None,
    page_prefix: str = PAGE_PREFIX,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Merge the delivered dumps into the stored tables, refresh the answers, and report how each answer changed.

    The tables and answers in ``out_dir`` form a single release, initialized from the tables in ``data_dir``. Each
    delivery is published atomically. An interrupted run resumes without rebuilding completed tables, and rerunning
    an applied delivery returns the existing report. Only new reviews are translated and labelled.

    A delivery contains ``store_pages`` and any of the three dumps. A table is not rewritten if its dump is missing or
    unchanged since the last merge, and neither is an answer that depends only on such tables.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    dump_fingerprints = {
        name: spec.fingerprint(data, price_divisor)
        for name, spec in DATASETS.items()
        if data.has(spec.dump)
    }
    if not dump_fingerprints:
        raise FileNotFoundError(f"{data.root} holds none of {', '.join(DUMPS)}")
    pages_fingerprint = (
        f"{data.fingerprint('store_pages')} {page_prefix} {price_divisor}"
    )
    delivery_fingerprint = f"{dump_fingerprints} {pages_fingerprint} {inputs.labelling_fingerprint(data, model_path) if 'reviews' in dump_fingerprints else ''}"
    if out.release.is_built_from(delivery_fingerprint, "answer_changes"):
        return out.read("answer_changes")
    if not DATASETS.keys() <= out.release.versions.keys():
        with out.publishing(data.fingerprint(*DATASETS)) as draft:
            map_concurrently(
                spark,
                lambda name: draft.replace(name, lambda: data.read(name)),
                DATASETS,
            )
            stage_answers(draft, draft.read)

    def merge_games() -> DataFrame:
        incoming_games = catalog.clean_games(
            load_dump(data, out, "game_dump"), data.read("store_pages"), price_divisor
        )
        return catalog.merge_catalogs(out.read("games"), incoming_games).drop("action")

    def merge_user_items() -> DataFrame:
        return libraries.replace_libraries(
            out.read("user_items"), load_dump(data, out, "library_dump")
        )

    def build_game_metadata() -> DataFrame:
        merged_reviews = draft.read("reviews")
        pages = data.read("store_pages")
        return interactions.describe_games(
            merged_reviews, draft.read("games"), pages, page_prefix, price_divisor
        )

    old_answers = answers.union_answers({name: out.read(name) for name in ANSWER_SPECS})
    with out.publishing(delivery_fingerprint) as draft:
        merge_steps = {
            "games": lambda: draft.replace("games", merge_games),
            "user_items": lambda: draft.replace("user_items", merge_user_items),
            "reviews": lambda: draft.append(
                "reviews", lambda: _label_new_reviews(data, out, model_path)
            ),
        }
        applied_inputs = draft.notes.get(_APPLIED_INPUTS, {})
        map_concurrently(
            spark,
            lambda name: merge_steps[name](),
            [
                name
                for name in dump_fingerprints
                if dump_fingerprints[name] != applied_inputs.get(name)
            ],
        )
        stale_answers = [
            name for name, spec in ANSWER_SPECS.items() if draft.changes(*spec.sources)
        ]
        new_answers = stage_answers(draft, draft.read, stale_answers)
        if draft.changes("games", "reviews") or pages_fingerprint != applied_inputs.get(
            _DESCRIPTIONS_TABLE
        ):
            _stage_interactions(
                draft, draft.replace(_DESCRIPTIONS_TABLE, build_game_metadata)
            )
        draft.replace(
            "answer_changes", lambda: answers.changes(old_answers, new_answers)
        )
        draft.notes[_APPLIED_INPUTS] = (
            applied_inputs
            | dump_fingerprints
            | {_DESCRIPTIONS_TABLE: pages_fingerprint}
        )
    return out.read("answer_changes")


def _stage_interactions(draft: DraftRelease, game_metadata: DataFrame) -> None:
    """Append interactions for new reviews, or rebuild the table if a previously reviewed game's metadata changed."""

    def read_published(name: str) -> DataFrame:
        return draft.release.table(name).read()

    is_initial_load = _DESCRIPTIONS_TABLE not in draft.release.versions
    if (
        is_initial_load
        or not interactions.find_changed_descriptions(
            read_published("reviews"),
            read_published(_DESCRIPTIONS_TABLE),
            game_metadata,
        ).isEmpty()
    ):
        draft.replace(
            "interactions",
            lambda: interactions.interactions(draft.read("reviews"), game_metadata),
        )
    elif draft.changes("reviews"):
        draft.append(
            "interactions",
            lambda: interactions.interactions(
                draft.read_appended("reviews"), game_metadata
            ),
        )


def _label_new_reviews(data: Tables, out: Tables, model_path: str | None) -> DataFrame:
    """Return the reviews not yet stored, with their original text and a sentiment label based on the cleaned text."""
    existing_reviews = out.read("reviews")
    new_reviews = reviews.find_new_reviews(
        load_dump(data, out, "review_dump"), existing_reviews
    )
    cleaned = new_reviews.withColumn("review", clean_review_text(F.col("review")))
    labels = sentiment.translate_and_label(
        cleaned, inputs.glossary(data), inputs.load_sentiment_model(data, model_path)
    )
    labelled = new_reviews.join(
        labels.select("review_id", "sentiment_analysis"), "review_id"
    )
    return labelled.withColumn("loaded_at", F.localtimestamp()).select(
        existing_reviews.columns
    )
