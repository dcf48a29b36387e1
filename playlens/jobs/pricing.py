"""Game price prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.models import price
from playlens.sources.tables import Tables


def predict_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on six sevenths of the priced games, save the model, and predict every game's price."""
    games = (
        Tables(spark, data_dir)
        .read("games")
        .withColumn("split", price.assign_game_split())
    )
    model = price.train(
        games.filter(F.col("split") == "train"), Tables.for_output(spark, out_dir)
    )
    return price.predict(model, games).select("id", "split", "predicted_price")
