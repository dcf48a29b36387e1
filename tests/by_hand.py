"""Pure-Python reference implementations that process the review and library dumps line by line."""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from datetime import date, datetime

REVIEW_FIELDS = dict(
    item_id=str,
    posted=str,
    recommend=bool,
    review=str,
    funny=str,
    last_edited=str,
    helpful=str,
)


def typed(record: dict, field: str, expected_type: type):
    value = record.get(field)
    return (
        value
        if type(value) is expected_type
        and (expected_type is not int or abs(value) < 2**63)
        else None
    )


def parse_id(text: str | None) -> int | None:
    return (
        int(text)
        if text and re.fullmatch("[0-9]+", text) and int(text) < 2**63
        else None
    )


def parse_date(text: str | None) -> date | None:
    for candidate in (text or "", f"{(text or '')[:-1]}, 2016."):
        try:
            return datetime.strptime(candidate, "Posted %B %d, %Y.").date()
        except ValueError:
            continue
    return None


def parse_valid_lines(
    dump: list[dict], array_field: str
) -> Iterator[tuple[int, str | None, list[dict]]]:
    for row in sorted(dump, key=lambda row: row["line_no"]):
        try:
            record = ast.literal_eval(row["line"])
        except (SyntaxError, ValueError):
            continue
        elements = (
            typed(record, array_field, list) if isinstance(record, dict) else None
        )
        if elements is not None and all(
            isinstance(element, dict) for element in elements
        ):
            yield row["line_no"], typed(record, "user_id", str), elements


def flatten_reviews(dump: list[dict]) -> list[dict]:
    return [
        dict(line_no=line_no, position=position, user_id=user_id)
        | {
            field: typed(review, field, expected_type)
            for field, expected_type in REVIEW_FIELDS.items()
        }
        for line_no, user_id, reviews in parse_valid_lines(dump, "reviews")
        for position, review in enumerate(reviews, 1)
    ]


def deduplicate_reviews(dump: list[dict]) -> list[dict]:
    first_by_key = {}
    for row in flatten_reviews(dump):
        first_by_key.setdefault((row["user_id"], row["item_id"], row["review"]), row)
    return [
        {
            name: row[name]
            for name in ("line_no", "position", "user_id", "recommend", "review")
        }
        | dict(posted=parse_date(row["posted"]), item_id=parse_id(row["item_id"]))
        for row in first_by_key.values()
    ]


def clean_text(text: str | None) -> str:
    cleaned = "".join(
        c for c in text or "" if c.isalnum() or c.isspace() or c in "_':()"
    )
    return cleaned if cleaned.strip() else "1"


def clean_reviews(dump: list[dict]) -> list[dict]:
    return [
        row | {"review": clean_text(row["review"])} for row in deduplicate_reviews(dump)
    ]


def user_items(dump: list[dict]) -> list[dict]:
    return [
        dict(
            line_no=line_no,
            position=position,
            id=parse_id(typed(item, "item_id", str)),
            item_name=typed(item, "item_name", str),
            playtime_forever=typed(item, "playtime_forever", int),
            user_id=user_id,
        )
        for line_no, user_id, items in parse_valid_lines(dump, "items")
        for position, item in enumerate(items, 1)
    ]


def replace_libraries(existing_rows, dump):
    last_line = {
        user_id: line_no
        for line_no, user_id, _ in parse_valid_lines(dump, "items")
        if user_id is not None
    }
    return [row for row in existing_rows if row["user_id"] not in last_line] + [
        {name: row[name] for name in ("id", "item_name", "playtime_forever", "user_id")}
        for row in user_items(dump)
        if row["line_no"] == last_line.get(row["user_id"])
    ]


def find_new_reviews(existing_rows, dump):
    def dedup_key(row):
        return row["user_id"], row["item_id"], row["review"]

    existing_keys = set(map(dedup_key, existing_rows))
    max_id = max(row["review_id"] for row in existing_rows)
    new_rows = [
        row for row in deduplicate_reviews(dump) if dedup_key(row) not in existing_keys
    ]
    return [
        row | {"review_id": review_id}
        for review_id, row in enumerate(new_rows, max_id + 1)
    ]
