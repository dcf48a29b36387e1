"""What a text's quality is judged by, computed inside tasks.

Its *form* is a few measurements that hold in any language written with spaces. Its *content* is the shares of its
words and of its sequences of three bytes, hashed into a fixed number of buckets.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from playlens.llm.bradley_terry import SparseMatrix
from playlens.llm.words import Words, distinct_per_list, owners, sequence_hashes, slices

# Classes of ASCII characters. All other bytes are letters of other alphabets, or control characters.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "bracket_or_quote": "()[]{}<>\"'`",
    "joiner": "-_/\\@+=",
    "symbol": "#$%&*^~",
    "bar": "|",
    "line_break": "\n",
}

FEATURES = (
    *(f"{name}_bytes" for name in CHARACTER_CLASSES),
    *(f"words_ending_in_{name}" for name in list(CHARACTER_CLASSES)[:-1]),
    "capitalized_words",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_five_word_runs",
    "brevity",
)

BUCKET_BITS = 15

# The buckets of byte triples come first, then those of words, and then the measurements of the form.
TRIPLE_BUCKETS = 2**BUCKET_BITS
N_BUCKETS = 2 * TRIPLE_BUCKETS
N_FEATURES = N_BUCKETS + len(FEATURES)

# Shares of n-grams are small, so they are scaled up to be penalised less. They are taken as
# if a text had some more, which keeps a very short one from being judged by a single word.
NGRAM_SCALE = 2
NGRAM_PRIOR = 30


def compute_raw_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's features. It does not depend on the other texts, not even in its last bit."""
    words = Words(texts)
    hashes = words.hashes(fold_case=True)
    total = (_compute_style_features(words, hashes) * weights[N_BUCKETS:]).sum(axis=1)
    for buckets, counts in _hash_ngrams(words, hashes):
        filled = np.flatnonzero(counts)
        sums = np.add.reduceat(
            weights.take(buckets), (np.cumsum(counts) - counts)[filled]
        )
        total[filled] += sums * _ngram_value(counts[filled])
    return total


def build_feature_rows(texts: pa.Array) -> SparseMatrix:
    """The features that ``merits`` weighs, one row per text. However long a text is, it fills each bucket once."""
    cells = []
    for rows in slices(texts):
        words = Words(texts[rows])
        hashes = words.hashes(fold_case=True)
        form = _compute_style_features(words, hashes)
        text, feature = form.nonzero()
        cells.append((rows.start + text, N_BUCKETS + feature, form[text, feature]))
        for buckets, counts in _hash_ngrams(words, hashes):
            distinct, repeats = np.unique(
                owners(counts) * N_BUCKETS + buckets, return_counts=True
            )
            text, bucket = np.divmod(distinct, N_BUCKETS)
            cells.append(
                (rows.start + text, bucket, repeats * _ngram_value(counts)[text])
            )
    return SparseMatrix(
        *map(np.concatenate, zip(*cells)), shape=(len(texts), N_FEATURES)
    )


def _hash_ngrams(
    words: Words, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and for byte triples: the buckets of all texts, one text after the other, and how many each has."""
    padded = np.concatenate([words.data, np.zeros(4, np.uint8)])
    triples = np.ndarray(len(words.data), "<u4", padded, strides=(1,)) & np.uint32(
        0xFFFFFF
    )
    of_triples = (
        (triples * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    ).astype(np.uint16)
    is_within_text = np.ones(len(padded), bool)
    is_within_text[words.offsets - 1] = is_within_text[words.offsets - 2] = False
    return [
        (
            TRIPLE_BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16),
            words.counts,
        ),
        (
            of_triples[is_within_text[: len(triples)]],
            np.maximum(np.diff(words.offsets) - 2, 0),
        ),
    ]


def _ngram_value(counts: np.ndarray) -> np.ndarray:
    return NGRAM_SCALE / (counts + NGRAM_PRIOR)


def _compute_style_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text, each from 0 to 1.

    They are square roots of shares, which gives weight to what is rare in prose. An empty text has only brevity.
    """
    n_texts = len(words.counts)
    n_classes = len(CHARACTER_CLASSES)
    text = owners(words.counts)
    lengths = words.stops - words.starts
    class_of = np.full(256, n_classes, np.uint8)
    for number, characters in enumerate(CHARACTER_CLASSES.values()):
        class_of[list(characters.encode())] = number

    def class_shares(data: np.ndarray, counts: np.ndarray) -> np.ndarray:
        cells = np.repeat(np.arange(n_texts) * (n_classes + 1), counts) + class_of[data]
        table = np.bincount(cells, minlength=n_texts * (n_classes + 1)).reshape(
            n_texts, -1
        )
        return table[:, :n_classes] / np.maximum(counts, 1)[:, None]

    def share_of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=n_texts) / np.maximum(words.counts, 1)

    def repeated_runs(size: int) -> np.ndarray:
        runs = np.maximum(words.counts - size + 1, 0)
        _, distinct = distinct_per_list(
            sequence_hashes(hashes, words.windows(size)[1], size), runs
        )
        return (runs - distinct) / np.maximum(runs, 1)

    doubled = np.zeros(len(hashes), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    shares = [
        class_shares(words.data, np.diff(words.offsets)),
        class_shares(words.data[words.stops - 1], words.counts)[:, :-1],
        share_of_words(class_of[words.data[words.starts]] == class_of[ord("A")]),
        share_of_words(lengths <= 3),
        share_of_words(lengths > 20),
        share_of_words(doubled),
        *map(repeated_runs, (1, 2, 5)),
        1 / (words.counts + 1),
    ]
    return np.sqrt(np.column_stack(shares))
