"""The five precomputed answer tables, and bulk lookup of responses for logged requests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import null_to_empty_array
from playlens.functions.numbers import parse_id
from playlens.functions.text import lookup_key, strip
from playlens.operators.joins import lookup_join, union_all
from playlens.operators.ranking import keep_first
from playlens.plans import playtime, yearly


class AnswerSpec(NamedTuple):
    """An answer table's builder, which takes a reader for its ``sources``, and its mapping to the common schema."""

    build: Callable[[Callable[[str], DataFrame]], DataFrame]
    sources: tuple[str, ...]
    subject: str
    entry: str
    name: str | None
    amount: str


ANSWER_SPECS = {
    "peak_year_by_genre": AnswerSpec(
        lambda read: playtime.peak_year_by_genre(read("user_items"), read("games")),
        sources=("user_items", "games"),
        subject="genre",
        entry="year",
        name=None,
        amount="playtime",
    ),
    "top_user_by_genre": AnswerSpec(
        lambda read: playtime.top_user_by_genre(read("user_items"), read("games")),
        sources=("user_items", "games"),
        subject="genre",
        entry="year",
        name="user_id",
        amount="playtime",
    ),
    "most_recommended_by_year": AnswerSpec(
        lambda read: yearly.top_games_by_year(read("reviews"), read("games"), True),
        sources=("reviews", "games"),
        subject="year",
        entry="position",
        name="title",
        amount="n_reviews",
    ),
    "least_recommended_by_year": AnswerSpec(
        lambda read: yearly.top_games_by_year(
            read("reviews"), read("games"), False, read("user_items")
        ),
        sources=("reviews", "games", "user_items"),
        subject="year",
        entry="position",
        name="title",
        amount="n_reviews",
    ),
    "sentiment_by_year": AnswerSpec(
        lambda read: yearly.sentiment_by_year(read("reviews")),
        sources=("reviews",),
        subject="year",
        entry="sentiment_analysis",
        name="sentiment",
        amount="n_reviews",
    ),
}


def union_answers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named answer tables into the common schema ``(answer, subject, entry, name, amount)``."""

    def to_common_schema(name: str, table: DataFrame) -> DataFrame:
        spec = ANSWER_SPECS[name]
        return table.select(
            F.lit(name).alias("answer"),
            F.col(spec.subject).cast("string").alias("subject"),
            F.col(spec.entry).alias("entry"),
            (F.col(spec.name) if spec.name else F.lit(None).cast("string")).alias(
                "name"
            ),
            F.col(spec.amount).alias("amount"),
        )

    return union_all(to_common_schema(name, table) for name, table in tables.items())


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of answers in the common schema, returning each row's old and new values and ``change`` type."""
    join_keys = ["answer", "subject", "entry"]
    value = F.struct("name", "amount")
    joined = old.select(*join_keys, value.alias("old")).join(
        new.select(*join_keys, value.alias("new")), join_keys, "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("changed")
    )
    old_columns = [
        F.col(f"old.{name}").alias(f"old_{name}") for name in ("name", "amount")
    ]
    return joined.select(
        *join_keys, *old_columns, "new.name", "new.amount", change_type.alias("change")
    )


def select_distinct_requests(log: DataFrame, endpoints: Iterable[str]) -> DataFrame:
    """Return the requests to ``endpoints``, deduplicated by ``request_id``. ``log`` may be a streaming DataFrame."""
    return log.filter(F.col("endpoint").isin(*endpoints)).dropDuplicates(["request_id"])


def responses(answers: DataFrame) -> DataFrame:
    """Build one nested response per endpoint and lowercase subject from answers in the common schema.

    A response has one entry per year, position or label, so it stays small regardless of data volume.
    """
    entries = F.sort_array(F.collect_list(F.struct("entry", "name", "amount")))
    nested = answers.groupBy(F.col("answer").alias("endpoint"), "subject").agg(
        entries.alias("entries")
    )
    return keep_first(
        nested.withColumn("key", F.lower("subject")), ["endpoint", "key"], ["subject"]
    )


def attach_responses(requests: DataFrame, prepared_responses: DataFrame) -> DataFrame:
    """Left join requests to the output of ``responses``, adding ``found``, ``subject`` and ``entries``."""
    is_year_endpoint = F.col("endpoint").isin(
        [name for name, spec in ANSWER_SPECS.items() if spec.subject == "year"]
    )
    argument = F.col("argument")
    join_key = F.when(
        is_year_endpoint, parse_id(strip(argument)).cast("string")
    ).otherwise(lookup_key(argument))
    joined = lookup_join(
        requests.withColumn("key", join_key),
        prepared_responses,
        ["endpoint", "key"],
        "left",
    )
    found = F.col("subject").isNotNull().alias("found")
    return joined.select(
        *requests.columns,
        found,
        "subject",
        null_to_empty_array(F.col("entries")).alias("entries"),
    )


def hourly_traffic(answered_requests: DataFrame) -> DataFrame:
    """Count total and not-found requests per date, hour of day and endpoint."""
    by_hour = answered_requests.groupBy(
        F.to_date("requested_at").alias("request_date"),
        F.hour("requested_at").alias("request_hour"),
        "endpoint",
    )
    return by_hour.agg(
        F.count("*").alias("n_requests"),
        F.count_if(~F.col("found")).alias("n_not_found"),
    )
