"""Parse numbered lines from the raw review, library and game dumps into typed records and report data quality issues.

A parsed dump has one row per line: ``line_no``, ``line``, the decoded ``record``, the line's record count
(``n_records``), and ``rejected``, which holds the rejection reason or null for accepted lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.dates import parse_posted
from playlens.functions.literals import from_json_object, from_python_literal
from playlens.functions.numbers import parse_id
from playlens.functions.urls import id_from_url
from playlens.sources.scratch import materialize

BAD_LINE = "bad_line"
SPARSE = "sparse"
NO_ID = "no_id"

REVIEW_LINE_SCHEMA = (
    "user_id string, reviews array<struct<item_id string, posted string, recommend boolean, review string, "
    "funny string, last_edited string, helpful string>>"
)
LIBRARY_LINE_SCHEMA = "user_id string, items array<struct<item_id string, item_name string, playtime_forever bigint>>"
GAME_LINE_SCHEMA = (
    "id string, title string, url string, genres array<string>, tags array<string>, price string, "
    "developer string, release_date string, reviews_url string, specs array<string>, early_access boolean, "
    "app_name string, publisher string"
)

# Catalog lines with fewer non-null fields than this are placeholders and are rejected as sparse.
MIN_GAME_VALUES = 5


def parse_review_dump(lines: DataFrame) -> DataFrame:
    """Parse lines that each contain one user's reviews as a Python literal."""
    return _parse_user_lines(lines, REVIEW_LINE_SCHEMA, "reviews")


def parse_library_dump(lines: DataFrame) -> DataFrame:
    """Parse lines that each contain one user's full library as a Python literal."""
    return _parse_user_lines(lines, LIBRARY_LINE_SCHEMA, "items")


def parse_game_dump(lines: DataFrame, min_values: int = MIN_GAME_VALUES) -> DataFrame:
    """Parse one JSON game record per line and add ``game_id`` from the record's id, falling back to its URL."""
    decoded = lines.withColumn(
        "record", from_json_object(F.col("line"), GAME_LINE_SCHEMA)
    )
    record = F.col("record")
    n_non_null = sum(
        record[name].isNotNull().cast("int")
        for name in decoded.schema["record"].dataType.names
    )
    game_id = parse_id(F.coalesce(record["id"], id_from_url(record["url"])))
    reason = (
        F.when(record.isNull(), BAD_LINE)
        .when(n_non_null < min_values, SPARSE)
        .when(game_id.isNull(), NO_ID)
    )
    return decoded.withColumns(
        {
            "game_id": game_id,
            "n_records": record.isNotNull().cast("int"),
            "rejected": reason,
        }
    )


def materialize_parsed_dump(parsed: DataFrame) -> DataFrame:
    """Materialize a parsed dump so it is decoded only once. Raw text is retained only for invalid lines."""
    return materialize(
        parsed.withColumn("line", F.when(_is_invalid_line(), F.col("line")))
    )


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(line_no, line, issue)`` for lines to quarantine. Sparse lines are expected, so they are excluded."""
    return parsed.filter(_is_invalid_line()).select(
        "line_no", "line", F.col("rejected").alias("issue")
    )


def flatten(parsed: DataFrame, array_field: str) -> DataFrame:
    """Explode ``array_field`` into rows of ``line_no``, 1-based ``position``, ``user_id`` and the element's fields."""
    elements = parsed.select(
        "line_no",
        "record.user_id",
        F.posexplode(f"record.{array_field}").alias("index", "element"),
    )
    return elements.select(
        "line_no", (F.col("index") + 1).alias("position"), "user_id", "element.*"
    )


def count_lines(parsed: DataFrame) -> DataFrame:
    """Return a single row of ingestion counts: ``lines_read``, ``bad_lines`` and ``records_read``."""
    return parsed.agg(
        F.count("*").alias("lines_read"),
        F.count_if(F.col("rejected") == BAD_LINE).alias("bad_lines"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("records_read"),
    )


def review_issues(parsed: DataFrame) -> DataFrame:
    """Return ``(line_no, issue, n_records)`` for malformed review lines, missing users, and invalid item ids or dates."""
    reviews = F.col("record.reviews")
    n_invalid_dates = F.size(
        F.filter(reviews, lambda review: parse_posted(review["posted"]).isNull())
    )
    return _get_user_line_issues(
        parsed,
        {"bad_item_id": _count_invalid_item_ids(reviews), "bad_date": n_invalid_dates},
    )


def library_issues(parsed: DataFrame) -> DataFrame:
    """Return ``(line_no, issue, n_records)`` for malformed library lines, missing users and invalid item ids."""
    return _get_user_line_issues(
        parsed, {"bad_item_id": _count_invalid_item_ids(F.col("record.items"))}
    )


def game_issues(parsed: DataFrame) -> DataFrame:
    """Return ``(line_no, issue, n_records)`` for catalog lines that are rejected or duplicate an earlier game id."""
    lines = materialize(parsed.select("line_no", "game_id", "rejected"))
    first_listings = (
        lines.filter(F.col("rejected").isNull())
        .groupBy("game_id")
        .agg(F.min("line_no").alias("line_no"))
    )
    return lines.join(first_listings, "line_no", "left_anti").select(
        "line_no",
        F.coalesce("rejected", F.lit("duplicate_id")).alias("issue"),
        F.lit(1).cast("bigint").alias("n_records"),
    )


def _parse_user_lines(lines: DataFrame, schema: str, array_field: str) -> DataFrame:
    decoded = lines.withColumn("record", from_python_literal(F.col("line"), schema))
    elements = F.col("record")[array_field]
    return decoded.withColumns(
        {
            "n_records": F.coalesce(F.array_size(elements), F.lit(0)),
            "rejected": F.when(elements.isNull(), BAD_LINE),
        }
    )


def _is_invalid_line() -> Column:
    return F.col("rejected").isin(BAD_LINE, NO_ID)


def _count_invalid_item_ids(elements: Column) -> Column:
    return F.size(
        F.filter(elements, lambda element: parse_id(element["item_id"]).isNull())
    )


def _get_user_line_issues(
    parsed: DataFrame, record_issue_counts: dict[str, Column]
) -> DataFrame:
    issue_counts = {
        "no_user": F.col("record.user_id").isNull().cast("int"),
        **record_issue_counts,
    }
    issue_map = F.map_from_arrays(
        F.lit(list(issue_counts)), F.array(*issue_counts.values())
    )
    issues = F.when(F.col("rejected").isNull(), issue_map).otherwise(
        F.create_map(F.lit(BAD_LINE), F.lit(1))
    )
    issue_rows = parsed.select(
        "line_no",
        F.explode(issues.cast("map<string, bigint>")).alias("issue", "n_records"),
    )
    return issue_rows.filter(F.col("n_records") > 0)
