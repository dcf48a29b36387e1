"""End-to-end pipeline from raw dumps to answer tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from playlens.concurrency import map_concurrently
from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.urls import PAGE_PREFIX
from playlens.jobs import inputs
from playlens.jobs.ingest import DATASETS, load_dump
from playlens.plans import answers, interactions, reviews, sentiment
from playlens.plans.answers import ANSWER_SPECS
from playlens.plans.language import Translator
from playlens.plans.sentiment import SentimentModel
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables


@short_lived()
def rebuild_from_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    translator: Translator | None = None,
    model: SentimentModel | None = None,
    model_path: str | None = None,
    page_prefix: str = PAGE_PREFIX,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Clean the dumps, label the reviews, write the answers and interactions, and return the answers.

    Every table is versioned and records a fingerprint of its input files and settings. A rerun builds only the tables
    that are missing or whose inputs have changed, including the files under ``model_path``. A ``translator`` or
    ``model`` object cannot be fingerprinted, so passing either always relabels the reviews.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    fingerprints = {
        name: dataset.fingerprint(data, price_divisor)
        for name, dataset in DATASETS.items()
    }
    labelling_fingerprint = (
        uuid.uuid4().hex
        if translator or model
        else inputs.labelling_fingerprint(data, model_path)
    )
    fingerprints["review_sentiment"] = (
        f"{fingerprints['reviews']} {labelling_fingerprint}"
    )
    derived_tables = [*ANSWER_SPECS, "interactions"]
    fingerprints |= dict.fromkeys(
        derived_tables, " ".join([*fingerprints.values(), page_prefix])
    )

    def run_stage(tables: Iterable[str], build: Callable[[str], DataFrame]) -> None:
        stale_tables = [
            name
            for name in tables
            if not out.versioned(name).is_built_from(fingerprints[name])
        ]
        map_concurrently(
            spark,
            lambda name: out.versioned(name).replace(
                build(name), inputs=fingerprints[name]
            ),
            stale_tables,
        )

    def build_clean_table(name: str) -> DataFrame:
        dataset = DATASETS[name]
        df = dataset.build(load_dump(data, out, dataset.dump), data, price_divisor)
        return reviews.with_review_ids(df) if name == "reviews" else df

    def build_sentiment_table(name: str) -> DataFrame:
        sentiment_model = model or inputs.load_sentiment_model(data, model_path)
        return sentiment.translate_and_label(
            out.read("reviews"), inputs.glossary(data), sentiment_model, translator
        )

    def read_table(name: str) -> DataFrame:
        return out.read("review_sentiment" if name == "reviews" else name)

    def build_derived_table(name: str) -> DataFrame:
        if name in ANSWER_SPECS:
            return ANSWER_SPECS[name].build(read_table)
        pages = data.read("store_pages")
        game_metadata = interactions.describe_games(
            read_table("reviews"),
            read_table("games"),
            pages,
            page_prefix,
            price_divisor,
        )
        return interactions.interactions(read_table("reviews"), game_metadata)

    run_stage(DATASETS, build_clean_table)
    run_stage(["review_sentiment"], build_sentiment_table)
    run_stage(derived_tables, build_derived_table)
    return answers.union_answers({name: out.read(name) for name in ANSWER_SPECS})
