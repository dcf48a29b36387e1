"""Batch inference with a pretrained three-class sentiment model on the executors.

The model directory contains ``model.onnx``, which takes ``input_ids`` and ``attention_mask`` and returns three logits,
its ``tokenizer.json``, and optionally a ``config.json`` whose ``id2label`` names the classes. Executors need the
``onnxruntime`` and ``tokenizers`` packages.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.sentiment import CODES, CLASS_NAMES, SCORE_COLUMNS
from playlens.plans.sentiment import CHUNK_TOKENS, SentimentModel
from playlens.sources import files

# Size limit for broadcasting a model file. It matches ONNX's own single-file limit.
MAX_FILE_BYTES = 2**31 - 1

_CHUNKS_PER_CALL = 32


def load_sentiment_model(
    spark: SparkSession,
    path: str,
    chunk_length: int = CHUNK_TOKENS,
    class_names: Sequence[str] | None = None,
) -> SentimentModel:
    """Load the model at ``path``. Texts are chunked using the model's own tokenizer and are never truncated.

    ``class_names`` gives the ``id2label`` names of the negative, neutral and positive classes, if they are nonstandard.
    Without ``id2label``, the outputs are assumed to be in that order.
    """
    tokenizer_bc, weights_bc = (
        _broadcast_file(spark, files.join(path, name))
        for name in ("tokenizer.json", "model.onnx")
    )
    class_indices = _read_class_indices(
        spark, files.join(path, "config.json"), class_names
    )

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_bc.value)
        for texts in batches:
            encodings = tokenizer.encode_batch(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _SentimentNetwork(
            weights_bc.value, _load_tokenizer(tokenizer_bc.value)
        )
        for batch in batches:
            scores = network.score(batch["tokens"].to_pylist())[:, class_indices]
            columns = {
                name: pa.array(scores[:, code], from_pandas=True)
                for code, name in enumerate(SCORE_COLUMNS)
            }
            yield pa.record_batch(
                {"review_id": batch["review_id"], "chunk": batch["chunk"], **columns}
            )

    def score(chunks: DataFrame) -> DataFrame:
        return chunks.mapInArrow(
            score_batches,
            "review_id bigint, chunk int, neg double, neu double, pos double",
        )

    return SentimentModel(score, tokenize, chunk_length)


class _SentimentNetwork:
    """Wrapper around an ONNX inference session, created once per task."""

    def __init__(self, weights: bytes, tokenizer):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(weights, options)
        probe = tokenizer.encode("a")
        text_indices = [
            i
            for i, sequence_id in enumerate(probe.sequence_ids)
            if sequence_id is not None
        ]
        self.opening = probe.ids[: text_indices[0]]
        self.closing = probe.ids[text_indices[-1] + 1 :]
        # Fail fast if the model cannot run at all, instead of labelling every review neutral.
        self._run([probe.ids[text_indices[0] : text_indices[-1] + 1]])

    def score(self, chunks: list[list[int]]) -> np.ndarray:
        """Return class probabilities for each chunk, or NaN where inference fails."""
        scores = np.empty((len(chunks), len(CODES)))
        length_order = np.argsort([len(chunk) for chunk in chunks])
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            indices = length_order[start : start + _CHUNKS_PER_CALL]
            scores[indices] = self._run_or_split([chunks[i] for i in indices])
        return scores

    def _run_or_split(self, chunks: list[list[int]]) -> np.ndarray:
        from onnxruntime.capi.onnxruntime_pybind11_state import (
            Fail,
            InvalidArgument,
            RuntimeException,
        )

        try:
            return self._run(chunks)
        except (Fail, InvalidArgument, RuntimeException):
            if len(chunks) == 1:
                return np.full((1, len(CODES)), np.nan)
            return np.vstack([self._run_or_split([chunk]) for chunk in chunks])

    def _run(self, chunks: list[list[int]]) -> np.ndarray:
        sequences = [self.opening + chunk + self.closing for chunk in chunks]
        lengths = np.array([len(ids) for ids in sequences])
        mask = np.arange(lengths.max()) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(sequences)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        logits = self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]
        exp_logits = np.exp(
            logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _load_tokenizer(tokenizer_json: bytes):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(files.read_bytes(spark, path, MAX_FILE_BYTES))


def _read_class_indices(
    spark: SparkSession, config_path: str, class_names: Sequence[str] | None
) -> list[int]:
    """Return the model's output indices for the negative, neutral and positive classes."""
    config = (
        json.loads(files.read_bytes(spark, config_path))
        if files.exists(spark, config_path)
        else {}
    )
    label2id = {
        name.lower(): int(index) for index, name in config.get("id2label", {}).items()
    }
    if not label2id and not class_names:
        return list(CODES)
    for names in [class_names] if class_names else [CLASS_NAMES, SCORE_COLUMNS]:
        indices = [label2id[name.lower()] for name in names if name.lower() in label2id]
        if sorted(indices) == list(CODES):
            return indices
    raise ValueError(
        f"The classes {list(label2id)} in {config_path} are not {CLASS_NAMES}: pass class_names"
    )
