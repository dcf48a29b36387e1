"""Column expressions for spans: zero-based, half-open intervals stored as ``(start, stop)`` structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.functions.arrays import evaluate_once

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def span(start: Column, stop: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def spans_or_empty(name: str) -> Column:
    """Return a column of spans, replacing null with an empty array."""
    return F.coalesce(name, F.array().cast(SPANS_TYPE))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint spans."""

    def sort_endpoints(unsorted_spans: Column) -> Column:
        # Pairing the n-th start with the n-th stop preserves coverage and eliminates nested spans.
        return F.zip_with(
            F.sort_array(unsorted_spans["start"]),
            F.sort_array(unsorted_spans["stop"]),
            span,
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["stop"] < F.get(sorted_spans, i + 1)["start"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap_after(i - 1))
        last_spans = F.filter(sorted_spans, lambda _, i: has_gap_after(i))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["stop"]),
        )

    return evaluate_once(evaluate_once(spans, sort_endpoints), merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by ``spans``, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def filter_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array elements not covered by ``spans``, which must already be merged."""

    def collect_gaps(array: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(array))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(array, start + 1, stop - start),
            )
        )

    return evaluate_once(items, collect_gaps)
