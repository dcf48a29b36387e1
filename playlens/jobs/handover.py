"""Export tables to CSV for other tools and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.sources.tables import Tables


def reviews_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the reviews to ``reviews.csv`` and read them back, preserving multi-line text, ids and types."""
    return _round_trip_csv(
        Tables(spark, data_dir),
        Tables.for_output(spark, out_dir),
        "reviews",
        "loaded_at",
    )


def games_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the catalog to ``games.csv`` with arrays serialized as strings, and read it back with arrays restored."""
    return _round_trip_csv(
        Tables(spark, data_dir), Tables.for_output(spark, out_dir), "games"
    )


def _round_trip_csv(
    data: Tables, out: Tables, name: str, *excluded_columns: str
) -> DataFrame:
    if data.locate(name) == out.path(f"{name}.csv"):
        raise ValueError(
            f"{data.locate(name)} would be overwritten while it is read; choose another output folder"
        )
    return out.write_csv(name, data.read(name).drop(*excluded_columns))
