"""Substring deduplication: use recompression to remove passages that occur in an earlier document.

1. The first rounds assign each word window an anchor: a symbol determined only by the words in that window. Several
   consecutive windows share an anchor, and anchors that occur more than once in the corpus mark candidate passages.
2. Later rounds compress each candidate into higher-level symbols until only one remains. Identical passages contain
   identical symbol ids, so ids from all levels are matched across the corpus. A symbol at least one window long that
   also occurs in an earlier document is removed in full.
3. Only windows not contained in such a symbol are fingerprinted. These resolve the boundaries of long duplicates and
   detect duplicates too short to contain a symbol.

Documents are never compared pairwise, so cost is linear in occurrences even for a passage in a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import evaluate_once
from playlens.llm import spans
from playlens.llm.recompression import find_long_symbols, compute_window_anchors
from playlens.llm.repeats import (
    Records,
    bucket_count,
    find_later_duplicates,
    find_duplicate_candidates,
)
from playlens.llm.rows import (
    DOCUMENT_KEY,
    select_documents_with_id,
    text_or_empty,
    pack_documents,
    unpack_rows,
)
from playlens.llm.words import (
    Words,
    bytes_to_texts,
    owners,
    concat_ranges,
    run_start_mask,
    sequence_hashes,
    slice_batches,
    slices,
    texts_to_bytes,
)
from playlens.operators import prefilter
from playlens.sources.scratch import materialize, short_lived

# A passage is a candidate duplicate range of a document, starting at word ``first``. Its text holds the word hashes.
_PASSAGE_KEY = [*DOCUMENT_KEY, "first"]
_PASSAGE_SCHEMA = "doc_id bigint, variant int, first int, text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalization, and windows are matched against the original input. ``text`` is replaced
    by the remaining text; each word is removed with its trailing whitespace. If ``keep_layout`` is false, the remaining
    words are joined by single spaces. Adds ``n_words``, ``n_removed`` and ``removed`` (the removed word spans).

    Null texts stay null, and texts shorter than a window lose no words. Duplicates within a document, or between rows
    with the same id, are kept. Rows with a null id neither lose words nor cause removals from other rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    packed = pack_documents(docs)
    with short_lived() as persist_result:
        duplicate_spans = persist_result(
            _find_repeated_spans(select_documents_with_id(packed), window)
        )
    removed = spans.spans_or_empty("removed")

    @F.arrow_udf("text string, n_words bigint")
    def remove_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return _remove_spans(
            texts,
            removed_spans,
            _remove_words_keeping_layout if keep_layout else _join_remaining_words,
        )

    deduplicated = remove_spans_udf(text_or_empty("row.text"), removed)
    return unpack_rows(
        prefilter.left_join(packed, duplicate_spans, DOCUMENT_KEY).withColumn(
            "cut", deduplicated
        ),
        text=F.when(F.col("row.text").isNotNull(), F.col("cut.text")),
        n_words=F.col("cut.n_words"),
        n_removed=spans.total_span_length(removed),
        removed=removed,
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, variant, removed)`` for documents that have words to remove."""
    symbol_spans, window_spans = find_later_duplicate_spans(texts, window)
    removed = spans.merged(F.collect_set("span")).alias("removed")
    return symbol_spans.union(window_spans).groupBy(*DOCUMENT_KEY).agg(removed)


def find_later_duplicate_spans(
    texts: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return two ``(doc_id, variant, span)`` DataFrames: duplicate symbols, and duplicates among remaining windows."""
    n_buckets = bucket_count(texts)
    start = F.col("start")
    shared_anchors = find_duplicate_candidates(
        texts,
        partial(_extract_anchors, window),
        {"start": "int", "windows": "int"},
        n_buckets,
    )
    candidate_spans = F.collect_list(spans.span(start, start + F.col("windows")))
    candidates = materialize(
        shared_anchors.groupBy("doc_id").agg(
            F.sort_array(candidate_spans).alias("stretches")
        )
    )
    candidate_texts = prefilter.inner_join(texts, candidates, ["doc_id"])
    passages = materialize(
        candidate_texts.mapInArrow(
            partial(_extract_candidate_passages, window), _PASSAGE_SCHEMA
        )
    )

    fields = {"variant": "int", "first": "int", "start": "int", "stop": "int"}
    duplicate_symbols = find_later_duplicates(
        passages, partial(_extract_symbols, window), fields, n_buckets
    )
    outermost = _outermost_spans(F.collect_set(spans.span(start, F.col("stop")))).alias(
        "symbols"
    )
    symbols_per_passage = materialize(
        duplicate_symbols.groupBy(*_PASSAGE_KEY).agg(outermost)
    )
    symbol_spans = symbols_per_passage.select(*_PASSAGE_KEY, F.inline("symbols"))
    document_span = spans.span(F.col("first") + start, F.col("first") + F.col("stop"))

    with_symbols = prefilter.left_join(
        passages, symbols_per_passage, _PASSAGE_KEY
    ).withColumn("symbols", spans.spans_or_empty("symbols"))
    duplicate_windows = find_later_duplicates(
        with_symbols,
        partial(_extract_fingerprints, window),
        {"variant": "int", "start": "int"},
        n_buckets,
    )
    return (
        symbol_spans.select(*DOCUMENT_KEY, document_span.alias("span")),
        duplicate_windows.select(
            *DOCUMENT_KEY, spans.span(start, start + window).alias("span")
        ),
    )


def _outermost_spans(symbols: Column) -> Column:
    """Return the spans not contained in any other. Input spans must be nested or disjoint."""

    def select_outermost(endpoints: Column) -> Column:
        # A boundary between outermost spans occurs wherever the nesting depth returns to zero.
        starts, stops = endpoints[0], endpoints[1]
        outer_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(F.get(stops, i - 1) <= start, F.lit(True)),
        )
        outer_stops = F.filter(
            stops, lambda stop, i: F.coalesce(stop <= F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(outer_starts, outer_stops, spans.span)

    return evaluate_once(
        F.array(F.sort_array(symbols["start"]), F.sort_array(symbols["stop"])),
        select_outermost,
    )


def _extract_anchors(window: int, batch: pa.RecordBatch) -> Records:
    """Return one record for each run of consecutive windows with the same anchor."""
    words = Words(batch["text"])
    text_idx, window_starts = words.windows(window)
    anchors = compute_window_anchors(words.hashes(), window_starts, window)
    run_starts = np.flatnonzero(run_start_mask(text_idx, anchors))
    return {
        "key": anchors[run_starts],
        "doc_id": batch["doc_id"].to_numpy()[text_idx[run_starts]],
        "start": window_starts[run_starts] - words.bounds[text_idx[run_starts]],
        "windows": np.diff(run_starts, append=len(window_starts)),
    }


def _extract_candidate_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row for each contiguous run of candidate windows."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        text_idx, window_starts = words.windows(window)
        is_candidate = _span_word_mask(words, batch["stretches"])[window_starts]
        text_idx, window_starts = text_idx[is_candidate], window_starts[is_candidate]
        run_starts = np.flatnonzero(
            run_start_mask(text_idx, window_starts - np.arange(len(window_starts)))
        )
        lengths = np.diff(run_starts, append=len(window_starts)) + window - 1
        text_idx, window_starts = text_idx[run_starts], window_starts[run_starts]
        encoded_hashes = bytes_to_texts(
            words.hashes()[concat_ranges(window_starts, lengths)],
            8 * np.cumulative_sum(lengths, include_initial=True),
        )
        passage_columns = {
            "first": (window_starts - words.bounds[text_idx]).astype(np.int32),
            "text": encoded_hashes,
        }
        yield pa.record_batch(
            {name: batch[name].take(text_idx) for name in DOCUMENT_KEY}
            | passage_columns
        )


def _extract_symbols(window: int, passages: pa.RecordBatch) -> Records:
    """Return one record per symbol at least a window long. The sum of its word hashes guards against id collisions."""
    hashes, bounds = _decode_word_hashes(passages)
    symbol_ids, starts, stops = find_long_symbols(
        hashes, owners(np.diff(bounds)), window
    )
    passage_idx = np.searchsorted(bounds, starts, side="right") - 1
    prefix_sums = np.cumulative_sum(hashes, include_initial=True)
    records = {name: passages[name].to_numpy()[passage_idx] for name in _PASSAGE_KEY}
    records |= {"key": symbol_ids, "check": prefix_sums[stops] - prefix_sums[starts]}
    return records | {
        "start": starts - bounds[passage_idx],
        "stop": stops - bounds[passage_idx],
    }


def _extract_fingerprints(window: int, passages: pa.RecordBatch) -> Records:
    """Return one record for each window not contained in any of its passage's duplicate ``symbols``.

    Skipped windows are not needed to match other documents either, since the earlier copy of the symbol contains them.
    """
    hashes, bounds = _decode_word_hashes(passages)
    symbols = passages["symbols"].flatten()
    starts, stops = (
        symbols.field(endpoint).to_numpy() for endpoint in ("start", "stop")
    )
    passage_offsets = np.repeat(
        bounds[:-1], passages["symbols"].value_lengths().to_numpy()
    )
    is_uncovered = np.ones(len(hashes), bool)
    is_uncovered[
        concat_ranges(passage_offsets + starts, stops - starts - window + 1)
    ] = False

    window_counts = np.diff(bounds) - window + 1
    passage_idx = owners(window_counts)
    window_starts = concat_ranges(bounds[:-1], window_counts)
    passage_idx = passage_idx[is_uncovered[window_starts]]
    window_starts = window_starts[is_uncovered[window_starts]]
    return {
        "key": sequence_hashes(hashes, window_starts, window),
        "check": sequence_hashes(hashes, window_starts, window, which=1),
        "doc_id": passages["doc_id"].to_numpy()[passage_idx],
        "variant": passages["variant"].to_numpy()[passage_idx],
        "start": (passages["first"].to_numpy() - bounds[:-1])[passage_idx]
        + window_starts,
    }


def _decode_word_hashes(passages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_bytes(passages["text"])
    return data.copy().view(np.uint64), offsets // 8


def _remove_spans(
    texts: pa.Array,
    removed_spans: pa.Array,
    rebuild_texts: Callable[[Words, np.ndarray], pa.Array],
) -> pa.Array:
    remaining_texts, word_counts = [], []
    for rows in slices(texts):
        words = Words(texts[rows])
        remaining_texts.append(
            rebuild_texts(words, _span_word_mask(words, removed_spans[rows])).view(
                pa.string()
            )
        )
        word_counts.append(words.counts)
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(remaining_texts), np.concatenate(word_counts)],
        ["text", "n_words"],
    )


def _remove_words_keeping_layout(words: Words, is_gone: np.ndarray) -> pa.Array:
    """Remove the words flagged by ``is_gone`` from each text, along with their trailing whitespace."""
    removed_idx = np.flatnonzero(is_gone)
    text_ends = words.offsets[owners(words.counts)[removed_idx] + 1]
    stops = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1], text_ends
    )
    removed_byte_idx = concat_ranges(
        words.starts[removed_idx], stops - words.starts[removed_idx]
    )
    return bytes_to_texts(
        np.delete(words.data, removed_byte_idx),
        words.offsets - np.searchsorted(removed_byte_idx, words.offsets),
    )


def _join_remaining_words(words: Words, is_gone: np.ndarray) -> pa.Array:
    """Join the remaining words of each text with single spaces."""
    remaining_idx = np.flatnonzero(~is_gone)
    offsets = np.append(
        np.column_stack([words.starts[remaining_idx], words.stops[remaining_idx]]),
        len(words.data),
    )
    remaining_words = bytes_to_texts(words.data, offsets).take(
        2 * np.arange(len(remaining_idx))
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(remaining_idx, words.bounds), remaining_words
        ),
        b" ",
    )


def _span_word_mask(words: Words, spans_per_text: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by their text's spans. Spans may overlap or extend past the text."""
    text_idx = owners(spans_per_text.value_lengths().to_numpy())
    flat_spans = spans_per_text.flatten()

    def count_endpoints(endpoint: str) -> np.ndarray:
        positions = np.minimum(
            words.bounds[text_idx] + flat_spans.field(endpoint).to_numpy(),
            words.bounds[text_idx + 1],
        )
        return np.bincount(positions, minlength=len(words.starts) + 1)

    return np.cumsum(count_endpoints("start") - count_endpoints("stop"))[:-1] > 0
