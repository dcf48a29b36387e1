"""Count tokens for byte-level BPE and SentencePiece tokenizers without fully encoding the text.

Most pre-tokens in a text are in the vocabulary. That does not guarantee a single token, though, because the merge
rules may still produce several. Each vocabulary entry is therefore encoded once up front. Entries verified to encode
as a single token are counted directly, and only the remaining pre-tokens go through the merges.

Only the library for the given tokenizer needs to be installed.
"""

from __future__ import annotations

import base64
import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.byte_level import pre_tokenize
from playlens.llm.rows import text_or_empty
from playlens.llm.words import slices, texts_to_bytes
from playlens.sources import files

MAX_TOKENIZER_BYTES = 64 * 2**20

# Larger slices have a higher share of duplicate pieces, which need no extra lookup.
_SLICE_BYTES = 4 * 2**20

# Limits of the per-task token count cache: number of distinct pieces and maximum piece length.
PIECE_CACHE_SIZE = 2**18
_MAX_CACHED_PIECE_LENGTH = 64

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"

# Protobuf bytes that, when appended to a model, clear its character map and disable its dummy prefix and trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file and the vocabulary entries that encode to a single token."""

    definition: bytes
    whole_tokens: frozenset[str]


class TokenCounter(ABC):
    """Counts tokens for batches of texts within a task, processing each distinct piece once per batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._whole_tokens = vocabulary.whole_tokens
        self._remembered = lru_cache(PIECE_CACHE_SIZE)(self._count_piece)

    @staticmethod
    @abstractmethod
    def prove(definition: bytes) -> Vocabulary:
        """Find the entries that encode to a single token. Raises if the fast path would miscount for this tokenizer."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pieces, bounds = _pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        tokens_per_piece = [
            (
                self._remembered(piece)
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._count_piece(piece)
            )
            for piece in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        cumulative_counts = np.cumulative_sum(
            np.array(tokens_per_piece, np.int64)[dict_encoded.indices.to_numpy()],
            include_initial=True,
        )
        return np.diff(cumulative_counts[bounds])

    @abstractmethod
    def _count_piece(self, piece: str) -> int:
        """Return the token count of a piece of text that starts and ends on token boundaries."""


class ByteBpeCounter(TokenCounter):
    """Token counter for a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        tokenizer = _load_json_tokenizer(vocabulary.definition)
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added_token = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    @staticmethod
    def prove(definition: bytes) -> Vocabulary:
        _check_is_plain_byte_bpe(json.loads(definition))
        tokenizer = _load_json_tokenizer(definition)
        tokenize = tokenizer.model.tokenize
        entries = tokenizer.get_vocab(with_added_tokens=False)
        return Vocabulary(
            definition,
            frozenset(entry for entry in entries if len(tokenize(entry)) == 1),
        )

    def _count_piece(self, piece: str) -> int:
        segments = self._added_token.split(piece)
        count = len(segments) - 1
        for segment in segments:
            for pre_token in pre_tokenize(segment, self._pre_tokenizer):
                count += (
                    1
                    if pre_token in self._whole_tokens
                    else len(self._merge(pre_token))
                )
        return count


class SentencePieceCounter(TokenCounter):
    """Token counter for a SentencePiece model. Normalizes each full text, then treats its pieces as pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self._normalize = _load_sentencepiece_model(vocabulary.definition).normalize
        self._merge = _load_sentencepiece_model(
            vocabulary.definition + _IDENTITY_NORMALIZER_SPEC
        ).encode

    @staticmethod
    def prove(definition: bytes) -> Vocabulary:
        model = _load_sentencepiece_model(definition + _IDENTITY_NORMALIZER_SPEC)
        entries = [
            model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(len(model))
        ]
        if " " not in entries or any(" " in entry.lstrip(" ") for entry in entries):
            raise ValueError(
                "Counting needs a model that knows the space, and has it only at the start of tokens"
            )
        return Vocabulary(
            definition,
            frozenset(entry for entry in entries if len(model.encode(entry)) == 1),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = [
            self._normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return super().count(pa.array(normalized, pa.large_string()))

    def _count_piece(self, piece: str) -> int:
        return 1 if piece in self._whole_tokens else len(self._merge(piece))


class RankFileCounter(TokenCounter):
    """Token counter for a ``tiktoken`` rank file. The definition is the file contents, a null byte and the split regex."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self._merge = _load_tiktoken_encoding(vocabulary.definition).encode_ordinary

    @staticmethod
    def prove(definition: bytes) -> Vocabulary:
        encoding = _load_tiktoken_encoding(definition)
        entries = [
            token.decode(errors="replace") for token in encoding.token_byte_values()
        ]
        if any(re.search(r"\S ", entry) for entry in entries):
            raise ValueError(
                "Counting needs a vocabulary in which no token reaches from a word into the next"
            )
        return Vocabulary(
            definition,
            frozenset(
                entry for entry in entries if len(encoding.encode_ordinary(entry)) == 1
            ),
        )

    def _count_piece(self, piece: str) -> int:
        return 1 if piece in self._whole_tokens else len(self._merge(piece))


def load_validated_vocabulary(
    path: str, content: bytes, split_pattern: str | None = None
) -> tuple[type[TokenCounter], Vocabulary]:
    """Return the counter class for a tokenizer file and the validated vocabulary to construct it with."""
    if path.endswith(".tiktoken") != bool(split_pattern):
        raise ValueError(
            "A .tiktoken file needs a split pattern, and any other file has its own"
        )
    if split_pattern:
        return RankFileCounter, RankFileCounter.prove(
            content + b"\0" + split_pattern.encode()
        )
    counter_cls = SentencePieceCounter if path.endswith(".model") else ByteBpeCounter
    return counter_cls, counter_cls.prove(content)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, split_pattern: str | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column that matches the tokenizer library's own token count for ``text``.

    A ``.model`` path is loaded as a SentencePiece model. A ``.tiktoken`` path is loaded as a rank file, and its
    ``split_pattern`` must split a word from the following space. Both treat special token strings as ordinary text.
    Any other path is loaded as a ``tokenizers`` byte-level BPE file, where such a string counts as one token. No
    special tokens, truncation or padding are applied. Null or empty text has zero tokens, and invalid UTF-8 is
    replaced with U+FFFD. Requires no shuffle.
    """
    spark = docs.sparkSession
    content = files.read_bytes(spark, tokenizer_path, MAX_TOKENIZER_BYTES)
    counter_cls, vocabulary = load_validated_vocabulary(
        tokenizer_path, content, split_pattern
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(Vocabulary(*broadcast_vocabulary.value))
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(texts[row_slice])
                        for row_slice in slices(texts, _SLICE_BYTES)
                    ]
                )
            )

    return docs.withColumn(
        "n_tokens", n_tokens(F.make_valid_utf8(text_or_empty("text")))
    )


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe pre-token boundaries, and return the pieces and the index of each text's first piece.

    Splits before each space that follows a known non-whitespace character: printable ASCII, or U+00C0 to U+07FF.
    """
    data, offsets = texts_to_bytes(texts)
    space_offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[space_offsets - 1]
    lead_byte = data[space_offsets - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_offsets[
            ((prev_byte > 0x20) & (prev_byte < 0x7F))
            | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
        ]
    ] = True
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_string(),
        len(piece_offsets) - 1,
        [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
    )
    return pieces, np.searchsorted(piece_offsets, offsets)


def _load_json_tokenizer(definition: bytes):
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(definition)


def _load_sentencepiece_model(definition: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=definition)


def _load_tiktoken_encoding(definition: bytes):
    from tiktoken import Encoding

    rank_data, _, pattern = definition.partition(b"\0")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.strip().splitlines())
    }
    return Encoding(
        "ranks", pat_str=pattern.decode(), mergeable_ranks=ranks, special_tokens={}
    )


def _check_is_plain_byte_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    requirements = {
        "a BPE model without dropout": model.get("type") == "BPE"
        and not model.get("dropout"),
        "no normalizer": not definition.get("normalizer"),
        "the byte-level pre-tokenizer": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "added tokens that hold no space and match anywhere": not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition.get("added_tokens", [])
        ),
    }
    if missing := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"Counting needs a tokenizer with {', '.join(missing)}")
