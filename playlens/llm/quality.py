"""A quality classifier that ranks documents with a Bradley-Terry model and applies a quantile threshold.

A document's raw score (the ``merit`` column) is a weighted sum of structural, word and character n-gram features (see
``text_features``). Sampled preference pairs are split into blocks, each block is fitted in its own task, and the weights
are averaged. A ranking does not define a decision boundary, so the threshold is a quantile of the corpus's raw scores.

Raters rarely see gibberish formatted like prose, so synthetic negatives are generated by randomizing the letters of
some preferred texts and ranking the copies below even the non-preferred texts. This teaches the model what words look
like, but means that the preferred examples must cover every language that should be kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.bradley_terry import SparseMatrix, fit_bradley_terry
from playlens.llm.rows import DOCUMENT_KEY, text_or_empty, pack_documents, unpack_rows
from playlens.llm.text_features import (
    N_FEATURES,
    TRIPLE_BUCKETS,
    build_feature_rows,
    compute_raw_scores,
)
from playlens.llm.words import bytes_to_texts, slices, texts_to_bytes
from playlens.operators import prefilter
from playlens.operators.joins import lookup_join
from playlens.operators.numbering import number_rows
from playlens.operators.sampling import sample_exactly
from playlens.sources.scratch import materialize, short_lived

MAX_EXAMPLES_PER_LABEL = 20_000
PAIRS_PER_EXAMPLE = 8
MAX_PAIRS = MAX_EXAMPLES_PER_LABEL * PAIRS_PER_EXAMPLE

# Each task trains on about this many texts per label. One in _SCRAMBLE_INTERVAL preferred texts gets a randomized copy.
BLOCK_EXAMPLES = 400
_SCRAMBLE_INTERVAL = 4

# A byte trigram is rare if it occurs in fewer than this many of a block's preferred texts. Rare trigrams share an
# extra feature, which is scaled up to reduce its regularization penalty.
_MIN_DOC_FREQUENCY = 2
_RARE_SCALE = 4

# Raw scores are quantized to this step, so their histogram is small and gives exact quantiles.
RAW_SCORE_STEP = 1 / 64

# Maps a block's preferred and non-preferred row indices to the row indices on each side of the training pairs.
_PairingFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class QualityModel(NamedTuple):
    """Feature weights, the raw score threshold (which maps to 0.5), and the fraction of the corpus below it.

    ``corpus`` is the materialized ``(doc_id, variant, merit)`` of the documents used to calibrate the threshold.
    """

    weights: np.ndarray
    threshold: float
    quantile: float
    corpus: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is preferred to one at the threshold. Requires no shuffle.

        Only ``text`` is read. Null text is scored as empty, and identical texts get identical scores.
        """
        return docs.withColumn(
            "score", self._score(_raw_score_column(docs.sparkSession, self.weights))
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at least 0.5, unchanged."""
        return docs.filter(
            _raw_score_column(docs.sparkSession, self.weights) >= self.threshold
        )

    def corpus_scores(self) -> DataFrame:
        """Return ``(doc_id, score)`` for every row of the calibration corpus without rereading its texts."""
        return self.corpus.select("doc_id", self._score(F.col("merit")).alias("score"))

    def accepted_of_corpus(self, docs: DataFrame) -> DataFrame:
        """Like ``accepted``, but for the calibration corpus. Only rows with a null id are rescored."""
        rejected = self.corpus.filter(F.col("merit") < self.threshold).select(
            *DOCUMENT_KEY
        )
        with_id = docs.filter(F.col("doc_id").isNotNull())
        without_id = docs.filter(F.col("doc_id").isNull())
        return unpack_rows(
            prefilter.anti_join(pack_documents(with_id), rejected, DOCUMENT_KEY)
        ).union(self.accepted(without_id))

    def _score(self, raw_score: Column) -> Column:
        return 1 / (1 + F.exp(self.threshold - raw_score))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_examples: int = MAX_EXAMPLES_PER_LABEL,
) -> QualityModel:
    """Fit a model to ``(doc_id, quality)`` labels, where quality 1 is preferred to quality 0.

    Pairs are drawn from a deterministic sample of at most ``max_examples`` documents per label. The threshold is
    calibrated on all documents to reject as many as possible without exceeding the fraction ``quantile`` or splitting
    tied scores. If no quantile is given, the one that minimizes classification errors on the labels is used.

    Null labels, labels with no matching document and conflicting labels are ignored. Duplicate labels count once.
    If either class has no examples, training is skipped and every text gets the same score and is accepted.
    """
    _check_quantile(quantile)
    quality = F.col("quality").cast("int")
    labels_by_doc = labels.filter(quality.isin(0, 1)).groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(
        F.when(F.min(quality) == F.max(quality), F.max(quality) == 1).alias(
            "is_preferred"
        )
    ).dropna()
    with short_lived() as keep:
        valid_labels = materialize(
            consistent_labels.join(_ids(docs), "doc_id", "left_semi")
        )
        by_label = valid_labels.filter("is_preferred"), valid_labels.filter(
            "NOT is_preferred"
        )
        samples = [
            sample_exactly(side, "doc_id", max_examples, seed=0) for side in by_label
        ]
        split_counts = [math.ceil(side.count() / BLOCK_EXAMPLES) for side in samples]
        weights = np.zeros(N_FEATURES)
        if min(split_counts):
            good, bad = (
                _assign_blocks(side, n_splits, max(split_counts))
                for side, n_splits in zip(samples, split_counts)
            )
            weights = _fit_averaged_weights(
                docs, good.union(bad), max(split_counts), _pair_round_robin
            )
        return _build_calibrated_model(
            weights, keep(_score_corpus(docs, weights)), quantile, valid_labels
        )


def fit_to_preferences(
    docs: DataFrame, preferences: DataFrame, quantile: float, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model to pairwise ``(preferred_id, other_id)`` preferences, such as raters' choices between two documents.

    Weights are fitted on a deterministic sample of at most ``max_pairs`` rows, and the threshold is calibrated on all
    documents as in ``fit_quality_model``. Every row counts, so a pair may appear several times and in either order.
    Rows that do not reference two distinct documents are ignored. If no rows remain, every text is accepted.
    """
    _check_quantile(quantile)
    id_cols = ["preferred_id", "other_id"]
    pairs = preferences.select([F.col(side).cast("bigint") for side in id_cols]).filter(
        "preferred_id != other_id"
    )
    with short_lived() as keep:
        doc_ids = materialize(_ids(docs).distinct())
        for side in id_cols:
            pairs = lookup_join(pairs, doc_ids.toDF(side), side, "left_semi")
        sampled = sample_exactly(
            materialize(pairs.withColumn("pair", F.xxhash64(*id_cols))),
            "pair",
            max_pairs,
            seed=0,
        )
        numbered = number_rows(sampled, ["pair"], "place")
        n_blocks, weights = math.ceil(numbered.count() / BLOCK_EXAMPLES), np.zeros(
            N_FEATURES
        )
        if n_blocks:
            exploded_pair = F.explode(
                F.create_map(F.lit(True), "preferred_id", F.lit(False), "other_id")
            )
            block = (F.col("place") % n_blocks).cast("int").alias("block")
            examples = numbered.select(
                exploded_pair.alias("is_preferred", "doc_id"), "place", block
            )
            weights = _fit_averaged_weights(
                docs, examples, n_blocks, lambda preferred, others: (preferred, others)
            )
        return _build_calibrated_model(
            weights, keep(_score_corpus(docs, weights)), quantile, None
        )


def _check_quantile(quantile: float | None) -> None:
    if quantile is not None and not 0 <= quantile < 1:
        raise ValueError("The quantile must be at least 0 and below 1")


def _ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"))


def _assign_blocks(side: DataFrame, n_splits: int, n_blocks: int) -> DataFrame:
    """Hash-partition one class's examples into blocks. Minority class splits are replicated across several blocks."""
    split_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_splits)).cast("int")
    blocks = F.explode(F.sequence(split_id, F.lit(n_blocks - 1), F.lit(n_splits)))
    return side.withColumn("place", F.col("doc_id")).withColumn("block", blocks)


def _pair_round_robin(
    good: np.ndarray, bad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each majority class example with ``PAIRS_PER_EXAMPLE`` draws from the minority class."""
    n_pairs = (
        PAIRS_PER_EXAMPLE * max(len(good), len(bad)) if len(good) and len(bad) else 0
    )
    return good.take(np.arange(n_pairs), mode="wrap"), bad.take(
        np.random.default_rng(0).permutation(n_pairs), mode="wrap"
    )


def _fit_averaged_weights(
    docs: DataFrame, examples: DataFrame, n_blocks: int, pairing_fn: _PairingFn
) -> np.ndarray:
    """Fit each block of ``(doc_id, is_preferred, place, block)`` examples and average the weights.

    If an id has several texts, the lexicographically smallest is used.
    """

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        texts = block["text"].cast(pa.binary()).combine_chunks()
        is_preferred = block["is_preferred"].to_numpy()
        weights = _fit_block_weights(
            texts,
            np.flatnonzero(is_preferred),
            np.flatnonzero(~is_preferred),
            pairing_fn,
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "weights": [weights.astype(np.float32).tobytes()],
            }
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    texts = (
        prefilter.bloom_filter_rows(texts, examples, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    blocks = (
        examples.join(texts, "doc_id")
        .repartitionById(n_blocks, "block")
        .groupBy("block")
    )
    fitted = (
        blocks.applyInArrow(fit_block, "block int, weights binary")
        .toArrow()
        .sort_by("block")
    )
    return sum(
        np.frombuffer(blob.as_buffer(), np.float32).astype(float)
        for blob in fitted["weights"]
    ) / len(fitted)


def _fit_block_weights(
    texts: pa.Array, good: np.ndarray, bad: np.ndarray, pairing_fn: _PairingFn
) -> np.ndarray:
    synthetic_negatives = _randomize_letters(
        texts.take(good[::_SCRAMBLE_INTERVAL] if len(bad) else bad)
    )
    rows, columns, values, (n_rows, _) = build_feature_rows(
        pa.concat_arrays([texts, synthetic_negatives])
    )
    preferred, others = pairing_fn(good, bad)
    preferred = np.append(preferred, np.resize(bad, len(synthetic_negatives)))
    others = np.append(others, np.arange(len(texts), n_rows))

    # Trigrams that are rare in preferred texts also get a shared weight, which generalizes to unseen trigrams.
    is_rare = (
        np.bincount(columns[np.isin(rows, good)], minlength=N_FEATURES)
        < _MIN_DOC_FREQUENCY
    )
    is_rare[TRIPLE_BUCKETS:] = False
    rare_values = _RARE_SCALE * np.bincount(rows, values * is_rare[columns], n_rows)
    rare_entries = np.arange(n_rows), np.full(n_rows, N_FEATURES), rare_values
    features = SparseMatrix(
        *map(np.append, (rows, columns, values), rare_entries),
        shape=(n_rows, N_FEATURES + 1),
    )
    weights = fit_bradley_terry(features, preferred, others)
    return weights[:-1] + _RARE_SCALE * weights[-1] * is_rare


def _randomize_letters(texts: pa.Array) -> pa.Array:
    data, offsets = texts_to_bytes(texts)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    # The three high bits of an ASCII letter encode its case, and the low five its position in the alphabet.
    random_letters = (data & np.uint8(0xE0)) + np.random.default_rng(0).integers(
        1, 27, len(data), np.uint8
    )
    return bytes_to_texts(np.where(is_letter, random_letters, data), offsets)


def _score_corpus(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    return pack_documents(docs).select(
        *DOCUMENT_KEY, _raw_score_column(docs.sparkSession, weights).alias("merit")
    )


def _build_calibrated_model(
    weights: np.ndarray,
    corpus: DataFrame,
    quantile: float | None,
    labels: DataFrame | None,
) -> QualityModel:
    labelled = (
        corpus.withColumn("is_preferred", F.lit(None))
        if labels is None
        else corpus.join(labels, "doc_id", "left")
    )
    label_balance = F.coalesce(
        F.sum(2 * F.col("is_preferred").cast("int") - 1), F.lit(0)
    ).alias("good_minus_bad")
    histogram = labelled.groupBy("merit").agg(
        F.count("*").alias("documents"), label_balance
    )
    return QualityModel(
        weights,
        *_find_threshold(histogram.toArrow().sort_by("merit"), quantile),
        corpus,
    )


def _find_threshold(histogram: pa.Table, quantile: float | None) -> tuple[float, float]:
    """Return the threshold, midway between two observed raw scores, and the fraction of documents below it."""
    if not len(histogram):
        return 0.0, 0.0
    raw_scores, doc_counts, label_balance = (
        histogram[name].to_numpy() for name in ("merit", "documents", "good_minus_bad")
    )
    fractions_below = (np.cumsum(doc_counts) - doc_counts) / doc_counts.sum()
    thresholds = raw_scores - np.diff(raw_scores, prepend=raw_scores[0]) / 2
    if quantile is None:
        added_errors = np.cumsum(label_balance) - label_balance
        best_indices = np.flatnonzero(added_errors == added_errors.min())
        midpoint = (
            raw_scores[max(best_indices[0] - 1, 0)] + raw_scores[best_indices[-1]]
        ) / 2
        quantile = fractions_below[
            best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]
        ]
    index = np.searchsorted(fractions_below, quantile, side="right") - 1
    return float(thresholds[index]), float(fractions_below[index])


def _raw_score_column(spark: SparkSession, weights: np.ndarray) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def raw_score_udf(texts: pa.Array) -> pa.Array:
        raw_scores = np.concatenate(
            [
                compute_raw_scores(texts[rows], broadcast_weights.value)
                for rows in slices(texts)
            ]
        )
        return pa.array(np.rint(raw_scores / RAW_SCORE_STEP) * RAW_SCORE_STEP)

    return raw_score_udf(text_or_empty("text"))
