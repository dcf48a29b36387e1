"""Predict a game's price from its genres, tags, age and developer.

Prices are skewed, so the model fits log price to keep a few expensive games from inflating every prediction.
Genres, tags and age are sparse features in a ridge regression. Developer cardinality grows with the catalog, so
developers use a lookup table instead: each one's mean residual, shrunk toward zero for those with few games.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import null_to_empty_array
from playlens.functions.numbers import is_finite
from playlens.operators.joins import lookup_join
from playlens.sources.tables import Tables

# One in every N games is held out for the test set.
TEST_SPLIT_MODULUS = 7

# Feature hashing bounds the model size without dropping any categorical values.
_HASHED_FEATURES = 2**20

# Genre features are repeated so that regularization shrinks them less than the many tags.
_GENRE_WEIGHT = 3
_REG_PARAM = 15.0
_BASE_YEAR = 2010

# Smoothing prior: each developer gets this many pseudo-observations with zero residual.
_PRIOR_GAMES = 10

# Cap the log price so that exponentiating it cannot overflow.
_MAX_LOG_PRICE = 700.0


class PriceModel(NamedTuple):
    """A fitted regression pipeline and its ``(developer, offset)`` lookup table."""

    regression: PipelineModel
    developers: DataFrame


def assign_game_split() -> Column:
    """Assign each game to ``train`` or ``test``, or to ``unpriced`` if it has no finite price."""
    split = F.when(F.col("id") % TEST_SPLIT_MODULUS == 0, "test").otherwise("train")
    return F.when(is_finite(F.col("price")), split).otherwise("unpriced")


def train(games: DataFrame, output_tables: Tables) -> PriceModel | None:
    """Fit the model on priced games, save it and return the reloaded copy. Return None for empty input."""
    n_games = games.count()
    if not n_games:
        return None
    train_df = _with_features(games).withColumn(
        "label", F.log1p(F.greatest("price", F.lit(0.0)))
    )
    stages = [
        CountVectorizer(
            vocabSize=_HASHED_FEATURES, inputCol="traits", outputCol="trait_counts"
        ),
        VectorAssembler(inputCols=["trait_counts", "years"], outputCol="features"),
        LinearRegression(regParam=_REG_PARAM / n_games, standardization=False),
    ]
    path = output_tables.path("price_model")
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(path)
    regression = PipelineModel.load(path)
    offset = F.sum(F.col("label") - F.col("prediction")) / (F.count("*") + _PRIOR_GAMES)
    grouped = (
        regression.transform(train_df).dropna(subset="developer").groupBy("developer")
    )
    return PriceModel(
        regression,
        output_tables.write(
            "developer_price_offsets", grouped.agg(offset.alias("offset"))
        ),
    )


def predict(model: PriceModel | None, games: DataFrame) -> DataFrame:
    """Add ``predicted_price``, rounded to cents: finite and non-negative even with missing data, 0 without a model."""
    if model is None:
        return games.withColumn("predicted_price", F.lit(0.0))
    predictions = model.regression.transform(_with_features(games)).select(
        *games.columns, "prediction"
    )
    log_price = F.col("prediction") + F.coalesce("offset", F.lit(0.0))
    price = F.round(
        F.expm1(F.least(F.greatest(log_price, F.lit(0.0)), F.lit(_MAX_LOG_PRICE))), 2
    )
    with_offsets = lookup_join(predictions, model.developers, "developer", "left")
    return with_offsets.select(*games.columns, price.alias("predicted_price"))


def _with_features(games: DataFrame) -> DataFrame:
    def hash_features(namespace: str, values: Column) -> Column:
        def hash_value(value: Column) -> Column:
            return F.pmod(
                F.xxhash64(F.lit(namespace), value), F.lit(_HASHED_FEATURES)
            ).cast("string")

        return F.array_distinct(F.transform(null_to_empty_array(values), hash_value))

    genres = F.concat(
        hash_features("genre", F.col("genres")),
        hash_features("main genre", F.array(F.get("genres", 0))),
    )
    categorical_features = F.concat(
        F.flatten(F.array_repeat(genres, _GENRE_WEIGHT)),
        hash_features("tag", F.col("tags")),
        hash_features(
            "dated", F.array(F.col("release_date").isNotNull().cast("string"))
        ),
    )
    # asinh is nearly linear for a decade or two and logarithmic beyond, so a mistyped year has little leverage.
    decades = F.asinh(F.coalesce(F.year("release_date") - _BASE_YEAR, F.lit(0)) / 10)
    return games.withColumns({"traits": categorical_features, "years": 10 * decades})
