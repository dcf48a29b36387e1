"""Tests for ONNX inference, using a tiny synthetic model and vocabulary."""

import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from playlens.jobs.rebuild import rebuild_from_dumps
from playlens.jobs.sentiment import (
    classify_sentiment,
    label_review_sentiment,
    label_reviews_pretrained,
)
from playlens.models.pretrained import load_sentiment_model
from tests.support import collect_sorted_tuples, versions, write_table

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

# Logits are ordered positive, neutral, negative. The token "crash" has no weight row, so inference fails on it.
WEIGHTS = {
    "[PAD]": (0, 0, 0),
    "[UNK]": (0, 0, 0),
    "[CLS]": (0, 1, 0),
    "[SEP]": (0, 0, 0),
}
WEIGHTS |= {"good": (2, 0, 0), "bad": (0, 0, 2), "##ly": (0, 0, 0)}


def encode_protobuf(*fields):
    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(tag, value):
        if isinstance(value, int):
            return encode_varint(tag << 3) + encode_varint(value)
        return encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(tag, value) for tag, value in fields)


def build_onnx_sum_model(weights):
    """Build a serialized ONNX model that computes logits by summing the weight rows of its input IDs."""
    keepdims_attr = encode_protobuf((1, b"keepdims"), (3, 0), (20, 2))
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"weights"), (1, b"input_ids"), (2, b"rows"), (4, b"Gather")
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, b"rows"),
                (1, b"axis"),
                (2, b"logits"),
                (4, b"ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, b"sum"),
        (
            5,
            encode_protobuf(
                (1, len(weights)),
                (1, 3),
                (2, 1),
                (8, b"weights"),
                (9, np.float32(weights).tobytes()),
            ),
        ),
        (5, encode_protobuf((1, 1), (2, 7), (8, b"axis"), (9, np.int64(1).tobytes()))),
        (
            11,
            encode_protobuf(
                (1, b"input_ids"), (2, encode_protobuf((1, encode_protobuf((1, 7)))))
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, b"logits"), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
            ),
        ),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture
def model_path(tmp_path):
    vocabulary = {token: token_id for token_id, token in enumerate([*WEIGHTS, "crash"])}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 3), ("[CLS]", 2)
    )
    tokenizer.enable_truncation(512)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_onnx_sum_model(list(WEIGHTS.values())))
    write_label_config(tmp_path, "positive", "neutral", "negative")
    return str(tmp_path)


def write_label_config(model_path, *class_names):
    Path(model_path, "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(class_names))})
    )


def write_reviews(base_dir, texts):
    rows = [
        dict(review_id=i, review=text, loaded_at=datetime(2016, 1, 1))
        for i, text in enumerate(texts)
    ]
    return write_table(base_dir / "data", "reviews", rows)


def test_classifies_full_text_in_subword_chunks(spark, model_path, tmp_path):
    labels = {
        "good": 2,
        "badly": 0,
        "other": 1,
        "1": 1,
        "": 1,
        None: 1,
        "goodly " * 255 + "badly " * 256: 0,
    }
    labelled = label_reviews_pretrained(
        spark, write_reviews(tmp_path, labels), model_path=model_path
    )
    assert [row[-1] for row in collect_sorted_tuples(labelled)] == list(labels.values())


def test_inference_failure_does_not_affect_other_chunks(spark, model_path, tmp_path):
    model = load_sentiment_model(spark, model_path, chunk_length=1)
    succeeded, partially_failed, failed = collect_sorted_tuples(
        classify_sentiment(
            spark, write_reviews(tmp_path, ["good", "good crash", "crash"]), model=model
        )
    )
    assert partially_failed == (
        1,
        succeeded[1],
        pytest.approx((succeeded[2] + 0.6) / 2),
        succeeded[3],
        2,
    )
    assert failed == (2, None, 0.6, None, 1)


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tokenizer.json"):
        load_sentiment_model(spark, str(tmp_path))


def test_classes_are_resolved_by_name_and_unknown_names_raise(
    spark, model_path, tmp_path
):
    def classify_positive_review(**options):
        model = load_sentiment_model(spark, model_path, **options)
        return (
            classify_sentiment(spark, write_reviews(tmp_path, ["good"]), model=model)
            .first()
            .sentiment_analysis
        )

    write_label_config(model_path, "POS", "NEU", "NEG")
    assert classify_positive_review() == 2
    write_label_config(model_path, "positive", "mixed", "negative")
    with pytest.raises(ValueError, match="class_names"):
        classify_positive_review()
    assert classify_positive_review(class_names=["negative", "mixed", "positive"]) == 2


def test_jobs_accept_model_path_and_rebuild_detects_model_change(
    spark, model_path, tmp_path_factory
):
    base_dir = tmp_path_factory.mktemp("rebuild")
    data_dir = write_reviews(base_dir, ["good"])
    out_dir = str(base_dir / "out")
    for name in ("library_dump", "game_dump", "store_pages", "glossary"):
        write_table(data_dir, name, [])
    line = "{'user_id': 'a', 'reviews': [{'posted': 'Posted May 1, 2014.', 'review': 'good'}]}"
    write_table(data_dir, "review_dump", [dict(line_no=1, line=line)])
    assert (
        label_review_sentiment(spark, data_dir, model_path=model_path)
        .first()
        .sentiment_analysis
        == 2
    )
    assert (
        rebuild_from_dumps(spark, data_dir, out_dir, model_path=model_path).first().name
        == "Positive"
    )
    write_label_config(model_path, "neg", "neu", "pos")
    assert (
        rebuild_from_dumps(spark, data_dir, out_dir, model_path=model_path).first().name
        == "Negative"
    )
    assert (versions(out_dir, "reviews"), versions(out_dir, "review_sentiment")) == (
        1,
        2,
    )
