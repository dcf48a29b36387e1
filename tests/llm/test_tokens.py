"""Tests comparing token counts with each tokenizer's reference library."""

import base64
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer, models, pre_tokenizers

from playlens.llm.byte_level import FAST_PATH_CODE_POINT_LIMIT, pre_tokenize
from playlens.llm.tokens import ByteBpeCounter, count_tokens, load_validated_vocabulary
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import records

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000",
    "  ",
    "the",
    " the",
    "'s",
    "'",
    "é",
    "жук",
    "中文",
    "😀",
    "42",
    "!?",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "e\u0301", "</s>", "<0x41>", "\u2581"]

BYTE_BPE = "byte_bpe_50k.json"
SENTENCE_PIECE = "piece_bpe_32k.model"
RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex used to build the tiktoken rank file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module", params=[BYTE_BPE, SENTENCE_PIECE, RANKS])
def path(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def pattern(path):
    return SPLIT_PATTERN if path.endswith(RANKS) else None


@pytest.fixture(scope="module")
def by_library(path, pattern):
    if pattern:
        token_rank_pairs = map(str.split, Path(path).read_text().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in token_rank_pairs}
        encoding = Encoding(
            "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_ordinary(text or ""))
    if path.endswith(SENTENCE_PIECE):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path, pattern):
    counter_cls, vocabulary = load_validated_vocabulary(
        path, Path(path).read_bytes(), pattern
    )
    return counter_cls(vocabulary)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_counts_match_reference_for_arbitrary_text(counter, by_library, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(by_library, texts))


def test_adds_token_count_to_every_row(spark, path, pattern, by_library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        " ".join(generate_words(random.Random(1), 150_000)),
        "twice",
        "twice",
    ]
    docs_df = corpus.with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    actual = records(count_tokens(docs_df, path, pattern))
    assert [(row["text"], row["n_tokens"]) for row in actual] == [
        (text, by_library(text)) for text in texts
    ]
    corpus.assert_clashing_columns_preserved(actual)


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, path, pattern, by_library
):
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(invalid_df, path, pattern).select("n_tokens").first()[
        0
    ] == by_library("a\ufffdb")


def test_empty_input_returns_no_rows(spark, path, pattern):
    assert count_tokens(documents(spark, []), path, pattern).collect() == []


def test_pre_tokenize_matches_reference_across_code_points():
    reference = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for character in map(chr, range(FAST_PATH_CODE_POINT_LIMIT + 10)):
        text = "a_a 1_1 !_! _ __  _\n_'_ '_e '_l a's _ ".replace("_", character)
        assert pre_tokenize(text, reference) == [
            pre_token for pre_token, _ in reference.pre_tokenize_str(text)
        ]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = ByteBpeCounter.prove(tokenizer.to_str().encode())
    assert vocabulary.whole_tokens == token_to_id.keys() - {"abc"}
    assert ByteBpeCounter(vocabulary).count(pa.array(["abc", "ab"])).tolist() == [2, 1]


def test_rejects_tokenizer_with_normalizer():
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text())
    lowercase_config = config | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError, match="no normalizer"):
        ByteBpeCounter.prove(json.dumps(lowercase_config).encode())


def test_rejects_rank_file_without_split_pattern_or_with_cross_word_tokens():
    tokens = [*(bytes([byte]) for byte in range(256)), b"a "]
    content = b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    with pytest.raises(ValueError, match="needs a split pattern"):
        load_validated_vocabulary("tiny.tiktoken", content)
    with pytest.raises(ValueError, match="into the next"):
        load_validated_vocabulary("tiny.tiktoken", content, ".+")
