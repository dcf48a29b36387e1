"""Vectorized word splitting and hashing with numpy, for use inside tasks. Texts are processed as UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Word delimiters, written as the body of a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Per-word arrays use tens of times as much memory as the text, so batches are processed in slices.
SLICE_BYTES = 2**20

# Odd multipliers for sequence hashing. The two values produce two independent hashes.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = texts_to_bytes(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.stops = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word. If ``fold_case`` is set, A-Z are lowercased first."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        if fold_case:
            padded |= (padded - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_block(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(stop - start, 8)]

        lengths = self.stops - self.starts
        hashes = mix64(read_block(self.starts, self.stops)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_indices = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        blocks = read_block(
            self.starts[word_indices] + 8 * block_indices, self.stops[word_indices]
        )
        np.add.at(
            hashes, word_indices, mix64(blocks ^ mix64(block_indices.view(np.uint64)))
        )
        return mix64(hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``size`` words within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return owners(window_counts), concat_ranges(self.bounds[:-1], window_counts)


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``texts_to_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices with about ``size`` bytes of text each. A text is never split."""
    _, offsets = texts_to_bytes(texts)
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``SLICE_BYTES`` in its ``text`` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    )


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, size: int, which: int = 0
) -> np.ndarray:
    """Hash the n-gram of ``size`` words that begins at each index in ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        combined += hashes[offset:][starts]
        combined *= MULTIPLIERS[which]
    return mix64(combined)


def distinct_per_list(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each of the consecutive lists with lengths ``counts``. Return the values and new lengths."""
    values = values.copy()
    list_indices = owners(counts)
    for start, stop in pairwise([0, *np.cumsum(counts).tolist()]):
        values[start:stop].sort()
    is_run_start = run_start_mask(list_indices, values)
    return values[is_run_start], np.bincount(
        list_indices[is_run_start], minlength=len(counts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element: 0 repeated ``counts[0]`` times, 1 repeated ``counts[1]`` times, etc."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
