"""Recompression of a sequence of words (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round compresses every run of equal symbols into one symbol, then partitions the symbols into left and right sets
and compresses every adjacent left-right pair. A new symbol's name is a hash of its parts, and its side is derived from
its name, so all tasks assign the same names without sharing a dictionary.

Identical passages therefore compress to identical symbols, except near their boundaries, where the result depends on
the surrounding words. To track this dependency, each symbol carries its context: the range of words read to derive it.
The same symbol is produced wherever those words occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from playlens.llm.words import (
    MULTIPLIERS,
    mix64,
    concat_ranges,
    run_start_mask,
    sequence_hashes,
)

_NO_ANCHOR = np.iinfo(np.uint64).max


class Symbols(NamedTuple):
    """The sequence after a compression step. Each symbol starts at word ``place`` and has context ``start:stop``.

    ``signature`` is a hash of the symbol and its context.
    """

    name: np.ndarray
    place: np.ndarray
    signature: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def compute_window_anchors(
    words: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return an anchor key for the window of word hashes at each offset in ``starts``. Equal windows get equal keys.

    The key is the signature of a symbol whose context lies inside the window and covers over half of it, which makes
    the key selective. Ties are broken by earliest step, then smallest signature. Adjacent windows usually select the
    same symbol. A window with no such symbol, e.g. inside a long run, falls back to a hash of all its words.
    """
    anchors = np.full(len(starts), _NO_ANCHOR)
    pending = np.arange(len(starts))
    for symbols in recompress(words):
        context_lengths = symbols.stop - symbols.start
        if not len(pending) or context_lengths.min() > window:
            break
        candidates = np.flatnonzero(
            (context_lengths > window // 2) & (context_lengths <= window)
        )
        min_starts = np.maximum(symbols.stop[candidates] - window, 0)
        n_windows = np.maximum(symbols.start[candidates] - min_starts + 1, 0)
        min_signatures = np.full(len(words), _NO_ANCHOR)
        np.minimum.at(
            min_signatures,
            concat_ranges(min_starts, n_windows),
            np.repeat(symbols.signature[candidates], n_windows),
        )
        anchors[pending] = min_signatures[starts[pending]]
        pending = pending[anchors[pending] == _NO_ANCHOR]
    anchors[pending] = sequence_hashes(words, starts[pending], window)
    return anchors


def find_long_symbols(
    words: np.ndarray, passage_ids: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(names, starts, ends)`` of symbols of at least ``min_length`` words at any level, deduplicated by span."""
    unigram_starts = np.arange(len(words) if min_length == 1 else 0)
    matches = [(words[unigram_starts], unigram_starts, unigram_starts + 1)]
    for symbols in recompress(words, passage_ids):
        ends = np.append(symbols.place[1:], len(words))
        long_indices = np.flatnonzero(ends - symbols.place >= min_length)
        matches.append(
            (
                symbols.name[long_indices],
                symbols.place[long_indices],
                ends[long_indices],
            )
        )
    names, starts, ends = map(np.concatenate, zip(*matches))
    _, unique_indices = np.unique(starts * (len(words) + 1) + ends, return_index=True)
    return names[unique_indices], starts[unique_indices], ends[unique_indices]


def recompress(
    words: np.ndarray, passage_ids: np.ndarray | None = None
) -> Iterator[Symbols]:
    """Yield the sequence after each compression step until one symbol remains, or one per passage.

    ``passage_ids`` holds each word's zero-based passage index. Symbols never cross passage boundaries.
    """
    positions = np.arange(len(words))
    symbols = Symbols(words, positions, words, positions, positions + 1)

    def boundary_mask() -> np.ndarray | bool:
        return (
            False if passage_ids is None else run_start_mask(passage_ids[symbols.place])
        )

    for round_number in count(1):
        if len(symbols.name) <= (1 if passage_ids is None else passage_ids[-1] + 1):
            return
        yield (symbols := _compress_runs(symbols, boundary_mask()))
        yield (symbols := _compress_pairs(symbols, round_number, boundary_mask()))


def _compress_runs(symbols: Symbols, is_boundary: np.ndarray | bool) -> Symbols:
    starts = np.flatnonzero(run_start_mask(symbols.name) | is_boundary)
    lengths = np.diff(starts, append=len(symbols.name))
    names = symbols.name[starts]
    runs = np.flatnonzero(lengths > 1)
    names[runs] = _combine_hashes(names[runs], lengths[runs].view(np.uint64))
    return _derive_symbols(symbols, names, starts, starts - 1, starts + lengths)


def _compress_pairs(
    symbols: Symbols, round_number: int, is_boundary: np.ndarray | bool
) -> Symbols:
    is_left = mix64(symbols.name + np.uint64(round_number)).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~(is_left | is_boundary)[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    names = symbols.name[starts]
    pairs = np.flatnonzero(is_pair_start[starts])
    names[pairs] = _combine_hashes(names[pairs], symbols.name[starts[pairs] + 1])
    # Whether a left symbol is paired depends on the next symbol; for a right symbol it depends on the previous one.
    context_first = starts - ~is_left[starts]
    return _derive_symbols(symbols, names, starts, context_first, context_first + 1)


def _derive_symbols(
    previous: Symbols,
    names: np.ndarray,
    starts: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> Symbols:
    """Derive each new symbol from a range of previous ones. An out-of-bounds context does not fit in any window."""
    context_start = np.append(previous.start, -1)[context_first]
    context_stop = np.append(previous.stop, previous.stop[-1] + 1)[context_last]
    first_signature = previous.signature.take(context_first, mode="clip")
    last_signature = previous.signature.take(context_last, mode="clip")
    return Symbols(
        names,
        previous.place[starts],
        _combine_hashes(first_signature * MULTIPLIERS[1] + names, last_signature),
        context_start,
        context_stop,
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * MULTIPLIERS[0] + right)
