"""User libraries: game ownership and playtime per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.numbers import parse_id
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import keep_last
from playlens.plans import dumps

# A user counts as engaged with a game when their playtime is strictly above this threshold.
ENGAGED_PLAYTIME_THRESHOLD = 50


def clean_user_items(parsed: DataFrame) -> DataFrame:
    """Flatten a parsed dump to one row per library entry, keeping duplicates."""
    return dumps.flatten(parsed, "items").select(
        "line_no",
        "position",
        parse_id(F.col("item_id")).alias("id"),
        "item_name",
        "playtime_forever",
        "user_id",
    )


def replace_libraries(existing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert libraries into ``existing`` by user, using each user's last dump line, even if its library is empty."""
    incoming = parsed.filter(F.col("rejected").isNull()).select(
        "record.user_id", "line_no", "record"
    )
    incoming = incoming.dropna(subset="user_id")
    unchanged = lookup_join(
        existing, incoming.select("user_id").distinct(), "user_id", "left_anti"
    )
    latest_items = clean_user_items(keep_last(incoming, ["user_id"], ["line_no"]))
    return latest_items.select(existing.columns).unionByName(unchanged)


def is_engaged(playtime: Column, threshold: int = ENGAGED_PLAYTIME_THRESHOLD) -> Column:
    """Return whether the playtime exceeds the engagement threshold."""
    return playtime > threshold


def engaged_plays(
    user_items: DataFrame, threshold: int = ENGAGED_PLAYTIME_THRESHOLD
) -> DataFrame:
    """Return the library rows with playtime above the threshold."""
    return user_items.filter(is_engaged(F.col("playtime_forever"), threshold))


def get_engaged_pairs(
    user_items: DataFrame, threshold: int = ENGAGED_PLAYTIME_THRESHOLD
) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs with at least one playtime above the threshold."""
    return get_owned_pairs(engaged_plays(user_items, threshold))


def get_owned_pairs(user_items: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` library pairs where both ids are non-null."""
    return (
        user_items.select("user_id", F.col("id").alias("item_id")).dropna().distinct()
    )
