"""Line-level deduplication of repeated content such as footers, licences and quoted posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import evaluate_once
from playlens.llm import spans
from playlens.llm.rows import (
    DOCUMENT_KEY,
    select_documents_with_id,
    pack_documents,
    unpack_rows,
)
from playlens.llm.words import WHITESPACE_CHARS
from playlens.operators import prefilter
from playlens.operators.joins import lookup_join
from playlens.sources.scratch import materialize, short_lived

_INLINE_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each sequence of ``window`` consecutive lines.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines do not count towards the window
    size, but are removed if they fall inside a duplicate window. Occurrences are ordered by ``doc_id``, then line
    number, so duplicates within a document are removed too. Windows overlap and are evaluated on the original input.
    Only hashes and affected texts are shuffled.

    Replaces ``text`` with the deduplicated text and adds ``n_lines``, ``n_removed`` and ``removed`` (the removed line
    spans). Null text stays null and, like empty text, has zero lines. Duplicate rows count as one occurrence and get
    the same result. Rows with a null id keep all their lines and do not affect other rows.
    """
    n_lines = F.when(
        F.col("row.text") != "", F.size(F.split("row.text", "\n"))
    ).otherwise(0)
    return unpack_rows(
        _deduplicate_lines(docs, window),
        text=F.col("left"),
        n_lines=n_lines.cast("bigint"),
        n_removed=spans.total_span_length(spans.spans_or_empty("removed")),
        removed=spans.spans_or_empty("removed"),
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop documents that deduplication leaves blank."""
    deduped = _deduplicate_lines(docs, window)
    return unpack_rows(
        deduped.filter(
            F.col("removed").isNull() | F.col("left").rlike(f"[^{WHITESPACE_CHARS}]")
        ),
        text=F.col("left"),
    )


def _deduplicate_lines(docs: DataFrame, window: int) -> DataFrame:
    """Return packed documents with ``removed`` (duplicate spans, null if none) and ``left`` (the remaining text)."""
    if window < 1:
        raise ValueError("A window needs at least one line")
    packed = pack_documents(docs)
    with short_lived() as keep:
        duplicate_spans = keep(
            _find_duplicate_spans(
                materialize(
                    _hash_line_windows(select_documents_with_id(packed), window)
                )
            )
        )
    remaining_text = F.array_join(
        spans.filter_outside_spans(F.split("row.text", "\n"), F.col("removed")), "\n"
    )
    remaining_text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        remaining_text
    )
    return prefilter.left_join(packed, duplicate_spans, DOCUMENT_KEY).withColumn(
        "left", remaining_text
    )


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, variant, key, check, start, stop)`` per window; key and check form a 128-bit fingerprint."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(line_number.alias("number"), F.xxhash64(line).alias("hash")),
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            hashes = [lines[index + offset]["hash"] for offset in range(window)]
            return F.struct(
                F.xxhash64(*hashes).alias("key"),
                F.xxhash64(F.lit(window), *hashes).alias("check"),
                lines[index]["number"].alias("start"),
                (lines[index + window - 1]["number"] + 1).alias("stop"),
            )

        return F.transform(F.slice(lines, window, F.size(lines)), hash_window)

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_INLINE_WHITESPACE))
    )
    return texts.select(
        *DOCUMENT_KEY,
        F.inline(
            evaluate_once(
                F.array_compact(F.transform(trimmed, hash_line)), build_windows
            )
        ),
    )


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, removed)`` for documents with duplicate lines to remove."""
    fingerprint_cols = ["key", "check"]
    position = F.struct("doc_id", "start")
    counts = windows.groupBy(*fingerprint_cols).agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    first_seen = materialize(
        counts.filter(F.col("occurrences") > 1).drop("occurrences")
    )
    duplicates = lookup_join(
        prefilter.bloom_filter_rows(windows, first_seen, fingerprint_cols),
        first_seen,
        fingerprint_cols,
    )
    line_spans = F.collect_set(spans.span(F.col("start"), F.col("stop")))
    return (
        duplicates.filter(position > F.col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.merged(line_spans).alias("removed"))
    )
