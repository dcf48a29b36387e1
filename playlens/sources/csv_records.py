"""Split large CSV files into records in parallel, with support for multiline quoted fields.

A newline ends a record only outside a quoted field. The first pass computes the quote state at the end of each input
split for both possible start states: outside and inside quotes. A prefix scan over the splits then resolves the actual
start states, so each task can assemble its own lines. Only the few records that cross a split or batch boundary are
shuffled.

As in Spark's CSV reader, a quote opens a field only as its first character, so the one in ``5" disk`` is a literal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.numbering import with_monotonic_id

# Compressed files are unsplittable, so they are divided into splits of this many lines during decompression.
LINES_PER_SPLIT = 2**14

_SPLIT_END_STATES_SCHEMA = (
    "file bigint, split bigint, from_outside boolean, from_inside boolean"
)
_FRAGMENTS_SCHEMA = (
    "file bigint, split bigint, line bigint, text string, opens boolean, closes boolean"
)

# A line starting outside quotes ends inside them if it has zero or more complete fields followed by an unclosed one.
_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"{_QUOTED_PATTERN}'
)
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED_PATTERN}(?:"{_UNQUOTED_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?\z',
)


def assemble_csv_records(plain: DataFrame, compressed: DataFrame) -> DataFrame:
    """Assemble ``(record, is_header)`` rows from the ``line`` column of two text scans, skipping empty records.

    Each compressed file is decompressed once by a single task, and its lines are repartitioned for processing.
    """
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    plain_lines_df = plain.select(
        file_id, F.col("_metadata.file_block_start").alias("split"), "line"
    )
    lines_df = _pin_input_splits(
        plain_lines_df.union(_repartition_lines(compressed.select(file_id, "line")))
    )
    lines_with_state_df = lines_df.join(
        F.broadcast(_resolve_split_start_states(lines_df)), ["file", "split"]
    )
    fragments_df = lines_with_state_df.select(
        "file", F.col("number").alias("split"), "line", "begins_inside"
    )
    fragments_df = fragments_df.mapInArrow(_join_lines, _FRAGMENTS_SCHEMA)

    is_complete = F.col("opens") & F.col("closes")
    sort_keys = ["split", "line"]
    record_number = F.count_if("opens").over(
        Window.partitionBy("file").orderBy(*sort_keys)
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct(*sort_keys, "text")))
    reassembled = (
        fragments_df.filter(~is_complete)
        .withColumn("number", record_number)
        .groupBy("file", "number")
    )
    reassembled = reassembled.agg(
        F.array_join(sorted_fragments["text"], "\n").alias("text"),
        F.bool_or(_is_header()).alias("is_header"),
    )
    complete_df = fragments_df.filter(is_complete).select(
        "text", _is_header().alias("is_header")
    )
    records_df = complete_df.union(reassembled.select(complete_df.columns)).filter(
        ~F.col("text").isin("", "\r")
    )
    return records_df.select(
        _normalize_line_endings(F.col("text")).alias("record"), "is_header"
    )


def _repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(file, split, line)`` rows, repartitioned into splits of consecutive lines."""
    with_split_df = with_monotonic_id(lines_df).withColumn(
        "split", F.expr(f"_step DIV {LINES_PER_SPLIT}")
    )
    return (
        with_split_df.repartition("file", "split")
        .sortWithinPartitions("_step")
        .select("file", "split", "line")
    )


def _pin_input_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits of a scan. Spark would replan them on every use, and differently after executor loss."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return the starting quote state of each split as ``(file, split, number, begins_inside)``.

    A split either resets the state to a fixed value, toggles it, or preserves it. The start state is therefore the
    state after the last reset, flipped once per later toggle. The result has one row per split, which is no more
    than Spark already tracks for the scan.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_state = F.expr("from_outside AND NOT from_inside")
    resets_state = F.expr("from_outside = from_inside")
    end_states_df = lines_df.mapInArrow(
        _compute_split_end_states, _SPLIT_END_STATES_SCHEMA
    ).withColumn("n_turns", F.count_if(toggles_state).over(preceding_window))
    last_reset_offset = F.last(
        F.when(resets_state, F.col("from_outside").cast("int") - F.col("n_turns")),
        ignorenulls=True,
    )
    starts_in_quotes = (
        F.coalesce(last_reset_offset.over(preceding_window), F.lit(0))
        + F.col("n_turns")
    ) % 2 == 1
    split_index = F.count("*").over(preceding_window)
    return end_states_df.select(
        "file",
        "split",
        split_index.alias("number"),
        starts_in_quotes.alias("begins_inside"),
    )


def _compute_split_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield whether each split ends inside a quoted field, for both possible start states."""
    for (file_id, split_id), chunks in _group_by_split(batches):
        end_states = [False, True]
        for chunk in chunks:
            line_end_states = _compute_line_end_states(chunk["line"])
            end_states = [
                _propagate_quote_states(*line_end_states, in_quotes)[-1]
                for in_quotes in end_states
            ]
        yield pa.record_batch(
            {
                "file": [file_id],
                "split": [split_id],
                "from_outside": end_states[:1],
                "from_inside": end_states[1:],
            }
        )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into records per split and batch. The first and last record of each chunk may be partial."""
    for (file_id, split_id), chunks in _group_by_split(batches):
        line_offset, in_quotes = 0, None
        for chunk in chunks:
            lines = chunk["line"]
            quote_states = _propagate_quote_states(
                *_compute_line_end_states(lines),
                in_quotes if line_offset else chunk["begins_inside"][0].as_py(),
            )
            boundaries = np.union1d(np.flatnonzero(~quote_states), [0, len(lines)])
            yield pa.record_batch(
                {
                    "file": np.full(len(boundaries) - 1, file_id),
                    "split": np.full(len(boundaries) - 1, split_id),
                    "line": line_offset + boundaries[:-1],
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(boundaries, lines),
                        pa.scalar("\n", lines.type),
                    ),
                    "opens": ~quote_states[boundaries[:-1]],
                    "closes": ~quote_states[boundaries[1:]],
                }
            )
            line_offset = line_offset + len(lines)
            in_quotes = quote_states[-1]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """Slice a task's batches at split boundaries and group the resulting chunks by ``(file, split)``."""

    def slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        file_ids = batch["file"].to_numpy()
        split_ids = batch["split"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (split_ids[1:] != split_ids[:-1])
            )
            + 1
        )
        return [
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries, batch.num_rows])
            if start < stop
        ]

    chunks = (chunk for batch in batches for chunk in slice_batch(batch))
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py())
    )


def _compute_line_end_states(lines: pa.Array) -> list[np.ndarray]:
    """Return two masks of the lines that end inside quotes: one for starting outside quotes, one for inside."""
    binary_lines = lines.cast(pa.large_binary())
    return [
        pc.match_substring_regex(binary_lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    ]


def _propagate_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return the initial quote state and the state after each line, using the same prefix scan as for splits."""
    from_outside = np.r_[starts_in_quotes, from_outside]
    from_inside = np.r_[starts_in_quotes, from_inside]
    toggle_counts = np.cumsum(from_outside & ~from_inside)
    last_reset_indices = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_counts)), 0)
    )
    return (
        from_outside[last_reset_indices]
        + toggle_counts
        - toggle_counts[last_reset_indices]
    ) % 2 == 1


def _is_header() -> Column:
    return (F.col("split") == 0) & (F.col("line") == 0)


def _normalize_line_endings(text: Column) -> Column:
    """A record without its carriage return, and then with plain line feeds inside, as Spark's reader gives it."""
    normalized = F.replace(F.left(text, F.length(text) - 1), F.lit("\r\n"), F.lit("\n"))
    return F.when(text.endswith("\r"), normalized).otherwise(text)
