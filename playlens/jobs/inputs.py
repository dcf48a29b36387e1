"""Derived inputs shared by several jobs.

The recommenders read the ``interactions`` table if the input directory has one, as the output of
``rebuild_from_dumps`` does. Otherwise they derive only the subset they need.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.urls import PAGE_PREFIX
from playlens.models import pretrained
from playlens.plans import interactions
from playlens.plans.language import Glossary
from playlens.plans.sentiment import SentimentModel, build_lexicon_model
from playlens.sources import files
from playlens.sources.tables import Tables

# Default cutoff for jobs that build from historical reviews and then apply later ones incrementally.
DEFAULT_TRAINING_CUTOFF = "2016-10-01 00:00:00"


class PointInTimeTables(Tables):
    """A view of the tables that excludes reviews loaded at or after ``cutoff``."""

    def __init__(self, data: Tables, cutoff: str):
        super().__init__(data.spark, data.root, data.release.number)
        self.cutoff = cutoff

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if name == "interactions":
            return df.join(self.read("reviews"), "review_id", "left_semi")
        return df.filter(~arrived_since(self.cutoff)) if name == "reviews" else df

    def fingerprint(self, *names: str) -> str:
        return f"{super().fingerprint(*names)} before {self.cutoff}"


def arrived_since(timestamp: str) -> Column:
    """Return a predicate matching reviews loaded at or after ``timestamp``."""
    return F.col("loaded_at") >= F.to_timestamp_ntz(F.lit(timestamp))


def get_arrival_watermark(data: Tables) -> str | None:
    """Return an exclusive upper bound on the reviews' ``loaded_at``, or None if load times are not recorded."""
    if isinstance(data, PointInTimeTables):
        return data.cutoff
    if (
        not data.has("reviews")
        or "loaded_at" not in (reviews := data.read("reviews")).columns
    ):
        return None
    return reviews.selectExpr(
        "CAST(max(loaded_at) + INTERVAL 1 MICROSECOND AS STRING)"
    ).first()[0]


def read_game_metadata(
    data: Tables,
    page_prefix: str = PAGE_PREFIX,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Return each game's metadata from the catalog, falling back to its store page."""
    return interactions.describe_games(
        *map(data.read, ("reviews", "games", "store_pages")), page_prefix, price_divisor
    )


def read_reviews_with_titles(data: Tables) -> DataFrame:
    """Return every review with its game's title."""
    return interactions.reviews_with_titles(
        data.read("reviews"), read_game_metadata(data)
    )


def read_liked_interactions(data: Tables) -> DataFrame:
    """Return the interactions in which a known user liked a game."""
    if data.has("interactions"):
        return data.read("interactions").filter(interactions.is_liked())
    return interactions.interactions(
        data.read("reviews").filter(interactions.is_liked()), read_game_metadata(data)
    )


def read_positive_pairs(data: Tables) -> DataFrame:
    """Return the positive user-game pairs used to train the recommenders."""
    return interactions.get_positive_pairs(read_liked_interactions(data))


def read_first_interactions(data: Tables) -> DataFrame:
    """Return at least the first interaction for every reviewed game."""
    if data.has("interactions"):
        return data.read("interactions")
    return interactions.get_first_interactions(
        data.read("reviews"), read_game_metadata(data)
    )


def stop_words(data: Tables) -> DataFrame:
    """Return the ``stop_words`` table, falling back to Spark's default English list."""
    if data.has("stop_words"):
        return data.read("stop_words")
    return data.spark.createDataFrame(
        pa.table({"token": StopWordsRemover.loadDefaultStopWords("english")})
    )


def interactions_fingerprint(data: Tables, *extra_tables: str) -> str:
    """Return a fingerprint of the recommenders' source files and any ``extra_tables``."""
    sources = (
        ["interactions"]
        if data.has("interactions")
        else ["reviews", "games", "store_pages"]
    )
    return data.fingerprint(*dict.fromkeys([*sources, *extra_tables]))


def glossary(data: Tables) -> Glossary:
    """Load the glossary of known words for each language."""
    return Glossary(data.read("glossary"))


def load_sentiment_model(data: Tables, model_path: str | None = None) -> SentimentModel:
    """Load the pretrained model from ``model_path``, or build a lexicon-based model if no path is given."""
    if model_path:
        return pretrained.load_sentiment_model(data.spark, model_path)
    return build_lexicon_model(data.read("sentiment_lexicon"))


def labelling_fingerprint(data: Tables, model_path: str | None = None) -> str:
    """Return a fingerprint of the files read by ``glossary`` and ``load_sentiment_model``."""
    if model_path:
        return f"{data.fingerprint('glossary')} {files.fingerprint(data.spark, [model_path])}"
    return data.fingerprint("glossary", "sentiment_lexicon")
